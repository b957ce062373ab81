"""Evaluate match scores and retrieval results against ground-truth labels.

Scored pairs have `match_probability` and `is_match` (1 or 0); rows where either is null are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from kinfold.functions.numbers import mean, safe_divide, sum_or_zero
from kinfold.operators.joins import join_pair_records, pair_columns
from kinfold.operators.ranking import Ordered

MATCH_THRESHOLD = 0.5


def evaluate(
    scored: DataFrame, group_col: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and the exact ROC AUC per group.

    The AUC comes from counts per distinct score and a distributed running sum over them. It is
    null if a class is missing.
    """
    score = col("match_probability")
    positives = col("matches")
    negatives = col("others")
    by_score = Ordered.of(
        _label_counts(scored, group_col, score), [group_col], ["match_probability"]
    )
    cumulative = by_score.running(
        "others_below", "sum", negatives, inclusive=False
    ).rows
    is_predicted_match = score >= threshold
    counts = cumulative.groupBy(group_col).agg(
        *_confusion_counts(is_predicted_match),
        sum_or_zero(when(~is_predicted_match, negatives)).alias("tn"),
        try_divide(
            F.sum(positives * (col("others_below") + negatives / 2)),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("auc_roc"),
    )
    tp = col("tp")
    errors = col("fp") + col("fn")
    f1 = safe_divide(2 * tp, 2 * tp + errors).alias("f1_score")
    return counts.select(
        group_col, "tp", "fp", "fn", "tn", *_precision_and_recall(), f1, "auc_roc"
    )


def threshold_sweep(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute precision and recall per group at each `threshold_pct` from 0 to 100."""
    score = col("match_probability")
    nearest_pct = floor(score * 100 + 0.5)
    max_threshold_pct = (nearest_pct - (score < nearest_pct / 100).cast("int")).alias(
        "last_reached"
    )
    counts = (
        _label_counts(scored, group_col, max_threshold_pct)
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(group_col, "threshold_pct")
        .agg(*_confusion_counts(col("threshold_pct") <= col("last_reached")))
    )
    return counts.select("*", *_precision_and_recall())


def retrieval_metrics(
    neighbors: DataFrame, true_links: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute recall and mean reciprocal rank of ranked neighbours at each cutoff `k`.

    Both inputs must contain distinct, directed pairs. Each `id_left` in `true_links` is a query.
    """
    rank = col("neighbor_rank")
    queries = (
        true_links.join(neighbors, ["id_left", "id_right"], "left")
        .groupBy("id_left")
        .agg(
            count("*").alias("links"),
            F.min(rank).alias("best_rank"),
            *(count_if(rank <= k).alias(f"found_{k}") for k in cutoffs),
        )
    )

    def metrics_at_k(k: int) -> Column:
        reciprocal_rank = when(col("best_rank") <= k, 1 / col("best_rank")).otherwise(
            0.0
        )
        return struct(
            lit(k).alias("k"),
            count("*").alias("query_count"),
            sum_or_zero("links").alias("true_links"),
            sum_or_zero(f"found_{k}").alias("found_links"),
            safe_divide(F.sum(f"found_{k}"), F.sum("links")).alias("recall_at_k"),
            mean(reciprocal_rank).alias("mean_reciprocal_rank"),
        )

    return queries.agg(array(*map(metrics_at_k, cutoffs)).alias("cutoffs")).select(
        inline("cutoffs")
    )


def distinct_labels(labelled: DataFrame) -> DataFrame:
    """Deduplicate labelled pairs as `id_left` < `id_right`, dropping self-pairs.

    `is_match` is true if any of a pair's labels is 1.
    """
    left, right = pair_columns("id")
    return (
        labelled.where(left != right)
        .groupBy(
            least(left, right).alias("id_left"), greatest(left, right).alias("id_right")
        )
        .agg((F.max("is_match") == 1).alias("is_match"))
    )


def link_accuracy(
    links: DataFrame, clustered: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Compute precision and recall on labelled pairs, for direct "links" and for "clusters".

    Links must be distinct, with `id_left` < `id_right`. The difference between the two rows shows
    the true and false positives added by transitive closure.
    """
    left, right = pair_columns("_cluster_id")
    with_clusters = join_pair_records(
        distinct_labels(labelled), clustered.select("id", "_cluster_id")
    )
    linked = links.select("id_left", "id_right", lit(True).alias("linked"))
    predictions = create_map(
        lit("links"), isnotnull("linked"), lit("clusters"), left == right
    )
    is_match = col("is_match").cast("int")
    return (
        with_clusters.join(linked, ["id_left", "id_right"], "left")
        .select(
            is_match.alias("matches"),
            (1 - is_match).alias("others"),
            explode(predictions),
        )
        .groupBy(col("key").alias("joined_by"))
        .agg(*_confusion_counts(col("value")))
        .select("*", *_precision_and_recall())
    )


def _label_counts(scored: DataFrame, group_col: str, score_bucket: Column) -> DataFrame:
    label = col("is_match")
    return (
        scored.dropna(subset=["match_probability", "is_match"])
        .groupBy(group_col, score_bucket)
        .agg(
            count_if(label == 1).alias("matches"), count_if(label == 0).alias("others")
        )
    )


def _confusion_counts(is_predicted_match: Column) -> list[Column]:
    return [
        sum_or_zero(when(is_predicted_match, col("matches"))).alias("tp"),
        sum_or_zero(when(is_predicted_match, col("others"))).alias("fp"),
        sum_or_zero(when(~is_predicted_match, col("matches"))).alias("fn"),
    ]


def _precision_and_recall() -> list[Column]:
    tp = col("tp")
    return [
        safe_divide(tp, tp + col("fp")).alias("precision_score"),
        safe_divide(tp, tp + col("fn")).alias("recall_score"),
    ]
