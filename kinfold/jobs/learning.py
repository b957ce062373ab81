"""Jobs that train, compare, calibrate and evaluate match classifiers.

Classifiers are trained only on the customer pair features, never on the external matcher's scores.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull

from kinfold.entities import customer
from kinfold.jobs.shared import (
    CUSTOMER_FEATURES,
    build_customer_features,
    load_standardized_customers,
    labelled_pairs,
    labels,
    scored_pairs,
)
from kinfold.operators import calibration, classifiers, evaluation, stewardship, trials
from kinfold.operators.features import pair_features
from kinfold.operators.joins import join_pair_records, pair_columns
from kinfold.operators.judging import is_uncertain
from kinfold.operators.staging import run_in_parallel, materialize, create_small_table
from kinfold.operators.training_sets import balanced_split, data_split, is_held_out
from kinfold.operators.trials import Trial
from kinfold.plans import models, reviews
from kinfold.sources.inputs import load
from kinfold.sources.lake import Lake

_EVALUATION_COLUMNS = (
    "train_pairs",
    "test_pairs",
    "tp",
    "fp",
    "fn",
    "tn",
    "f1_score",
    "auc_roc",
)


def train_logistic_matcher(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train and save a regularized logistic regression model, then score every customer pair."""
    return _train_and_score(Lake(spark, lake_dir), data_dir, "logistic")


def train_boosted_matcher(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    max_rows: int | None = classifiers.MAX_BOOSTED_ROWS,
) -> DataFrame:
    """Train and save a gradient-boosted tree model, then score every customer pair.

    The training set is capped at approximately `max_rows` pairs. Pass None to use all of them.
    """
    return _train_and_score(
        Lake(spark, lake_dir), data_dir, "boosted", max_rows=max_rows
    )


def select_best_matcher(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Evaluate every classifier type on the test set and save the simplest one with the best F1."""
    train, test = _split_train_test(_load_labelled_examples(spark, data_dir))
    candidates = {
        model_type: Trial(model_type, train, test)
        for model_type in classifiers.CLASSIFIERS
    }
    outcomes = trials.run(spark, candidates, CUSTOMER_FEATURES)
    best_model_type = max(
        outcomes, key=lambda model_type: outcomes[model_type].results["f1_score"]
    )
    models.save_matcher(
        Lake(spark, lake_dir), "customer_matcher", outcomes[best_model_type]
    )
    results = trials.as_table(spark, outcomes, "model_name")
    return results.select(
        "model_name",
        *_EVALUATION_COLUMNS,
        (col("model_name") == best_model_type).alias("is_best")
    )


def validate_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a logistic regression model, holding out one source system at a time."""
    examples = build_customer_features(spark, data_dir).join(
        labels(spark, data_dir), "pair_id"
    )
    examples_with_sources = join_pair_records(
        examples,
        load_standardized_customers(spark, data_dir).select("id", "source_system"),
    )
    pair_sources = array(*pair_columns("source_system")).alias("sources")
    dataset = examples_with_sources.select("is_match", *CUSTOMER_FEATURES, pair_sources)
    outcomes = trials.leave_each_out(dataset, "sources", "logistic", CUSTOMER_FEATURES)
    return trials.as_table(spark, outcomes, "held_out_source").select(
        "held_out_source", *_EVALUATION_COLUMNS
    )


def feature_importance(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most important features for each of the logistic and boosted matchers."""
    train, _ = _split_train_test(_load_labelled_examples(spark, data_dir))
    model_types = ("logistic", "boosted")
    fitted_models = run_in_parallel(
        spark,
        *(
            partial(classifiers.train, train, CUSTOMER_FEATURES, model_type)
            for model_type in model_types
        )
    )
    rows = [
        (model_type, rank, name, importance)
        for model_type, model in zip(model_types, fitted_models)
        for rank, (name, importance) in enumerate(
            classifiers.importances(model)[:top_n], start=1
        )
    ]
    schema = (
        "model_name string, importance_rank int, feature_name string, importance double"
    )
    return create_small_table(spark, rows, schema)


def retrain_from_feedback(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare the logistic matcher before and after adding steward decisions to its training labels.

    Manually verified labels take precedence over steward labels, and feedback excludes held-out pairs.
    """
    lake = Lake(spark, lake_dir)
    examples = _load_examples(spark, data_dir)
    tasks = stewardship.create_pending_tasks(
        scored_pairs(spark, data_dir, "customer").where(is_uncertain())
    )
    reviewed_tasks = stewardship.apply_decisions(
        tasks, load(spark, data_dir, "steward_decisions")
    )
    steward_labels = materialize(stewardship.training_labels(reviewed_tasks))
    reviews.store_labels(lake, steward_labels)

    train, test = _split_train_test(examples)
    feedback_candidates = examples.where(isnull("is_match") & ~is_held_out()).drop(
        "is_match"
    )
    feedback = feedback_candidates.join(
        steward_labels.select("pair_id", "is_match"), "pair_id"
    )
    versions = {
        "before": Trial("logistic", train, test),
        "after": Trial("logistic", train.unionByName(feedback), test),
    }
    outcomes = trials.run(spark, versions, CUSTOMER_FEATURES)
    for outcome in outcomes.values():
        models.save_matcher(lake, "customer_matcher", outcome)
    return trials.as_table(spark, outcomes, "model_version").select(
        "model_version", "train_pairs", "test_pairs", "f1_score", "auc_roc"
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Calibrate the external matcher's scores to observed match rates and save the fitted curves."""
    fitted_curves = calibration.fit_curves(
        labelled_pairs(spark, data_dir), "entity_type"
    )
    curves = Lake(spark, lake_dir).publish(fitted_curves, "models/score_calibration")
    calibrated = calibration.apply_curves(
        scored_pairs(spark, data_dir), curves, "entity_type"
    )
    return calibrated.select(
        "pair_id", "entity_type", "match_probability", "calibrated_probability"
    )


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stratified train/test split of labelled pairs, with a balanced sample and weights."""
    labelled = labelled_pairs(spark, data_dir).select(
        "pair_id", "entity_type", "is_match"
    )
    return balanced_split(labelled, "entity_type")


def match_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external matcher's confusion matrix, precision, recall, F1 and AUC per entity type."""
    results = evaluation.evaluate(labelled_pairs(spark, data_dir), "entity_type")
    metric_columns = ("precision_score", "recall_score", "f1_score", "auc_roc")
    return results.withColumns({name: F.round(name, 4) for name in metric_columns})


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external matcher's precision and recall at each threshold, for threshold tuning."""
    return evaluation.threshold_sweep(labelled_pairs(spark, data_dir), "entity_type")


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_customer_features(spark, data_dir).select(
        "pair_id", *CUSTOMER_FEATURES
    )
    labelled = features.join(labels(spark, data_dir), "pair_id", "left")
    return materialize(labelled.withColumn("data_split", data_split()))


def _load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the train and test rows of `_load_examples`, for jobs that score no other pairs."""
    pairs = labelled_pairs(spark, data_dir, "customer")
    features = pair_features(
        pairs, load_standardized_customers(spark, data_dir), customer.FEATURES
    )
    labelled = features.select("pair_id", *CUSTOMER_FEATURES, "is_match")
    return materialize(labelled.withColumn("data_split", data_split()))


def _split_train_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return examples.where("data_split = 'train'"), examples.where("data_split = 'test'")


def _train_and_score(
    lake: Lake, data_dir: str, model_type: str, **train_params: object
) -> DataFrame:
    examples = _load_examples(lake.spark, data_dir)
    outcome = Trial(model_type, *_split_train_test(examples), train_params).run(
        CUSTOMER_FEATURES
    )
    models.save_matcher(lake, "customer_matcher", outcome)
    scored = classifiers.score(outcome.model, examples).select(
        "pair_id", "data_split", "is_match", "match_probability", "_is_match"
    )
    return lake.publish(scored, "gold/customer_scored_pairs")
