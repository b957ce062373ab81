"""Jobs that build and analyze the pair features used to train classifiers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinfold.entities import company, product
from kinfold.jobs.shared import (
    CUSTOMER_FEATURES,
    LAST_QUARTER,
    load_standardized_companies,
    build_customer_features,
    load_standardized_products,
    scored_pairs,
)
from kinfold.operators import feature_statistics
from kinfold.operators.features import pair_features
from kinfold.operators.staging import materialize
from kinfold.sources.lake import Lake

_SCORE_COLUMNS = ("entity_type", "match_probability", "scored_at")


def pair_features_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build customer pair features comparing name, email, street, location and creation date."""
    return _publish_features(
        spark, lake_dir, "customer", build_customer_features(spark, data_dir)
    )


def pair_features_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build company pair features comparing name, phonetic name, street, location and codes."""
    pairs = scored_pairs(spark, data_dir, "company")
    records = load_standardized_companies(spark, data_dir)
    return _publish_features(
        spark, lake_dir, "company", pair_features(pairs, records, company.FEATURES)
    )


def pair_features_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build product pair features comparing name, SKU and price."""
    pairs = scored_pairs(spark, data_dir, "product")
    records = load_standardized_products(spark, data_dir)
    return _publish_features(
        spark, lake_dir, "product", pair_features(pairs, records, product.FEATURES)
    )


def feature_impute_scale(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Impute and scale the customer pair features, saving the scaler for later scoring."""
    features = materialize(
        build_customer_features(spark, data_dir).select("pair_id", *CUSTOMER_FEATURES)
    )
    fitted_scaler = feature_statistics.fit_scaler(features, CUSTOMER_FEATURES)
    scaler = Lake(spark, lake_dir).publish(
        fitted_scaler, "models/customer_feature_scaler"
    )
    return feature_statistics.apply_scaler(
        features, scaler, flag_nulls=["created_days_diff"]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between customer pair features to identify redundant ones."""
    return feature_statistics.correlations(
        build_customer_features(spark, data_dir), CUSTOMER_FEATURES
    )


def feature_drift(
    spark: SparkSession, data_dir: str, live_from: datetime = LAST_QUARTER
) -> DataFrame:
    """Measure drift in each customer pair feature and the match score since `live_from`."""
    monitored_columns = [*CUSTOMER_FEATURES, "match_probability"]
    is_live = col("scored_at") >= lit(live_from)
    return feature_statistics.drift(
        build_customer_features(spark, data_dir), monitored_columns, is_live
    )


def _publish_features(
    spark: SparkSession, lake_dir: str | None, entity: str, features: DataFrame
) -> DataFrame:
    return Lake(spark, lake_dir).publish(
        features.drop(*_SCORE_COLUMNS), f"gold/{entity}_pair_features"
    )
