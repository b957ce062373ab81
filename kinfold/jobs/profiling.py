"""Jobs that profile the raw tables and recommend match settings. No tables are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws, transform

from kinfold.operators.profiling import approximate_profile, profile
from kinfold.operators.roles import recommend, with_roles
from kinfold.sources.inputs import (
    RECORD_TABLES,
    business_columns,
    load,
    load_repartitioned,
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, lengths, ranges and sample values for each business column."""
    return _profile_raw_tables(spark, data_dir).select(
        "table_name",
        "column_name",
        "total_count",
        "null_count",
        "null_ratio",
        "distinct_count",
        "distinct_ratio",
        "avg_length",
        "max_length",
        "sample_values",
        "min_value",
        "max_value",
        "is_key_candidate",
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile customers per source system, using approximate distinct counts to reduce cost."""
    raw_df = load(spark, data_dir, "customer_raw")
    return approximate_profile(raw_df, "source_system", business_columns(raw_df))


def profile_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each business column's semantic role and flag PII and likely data quality issues."""
    return with_roles(_profile_raw_tables(spark, data_dir)).select(
        "table_name",
        "column_name",
        "role",
        "is_pii",
        "high_null_rate",
        "all_empty",
        "unique_per_row",
    )


def plan_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw table's entity type and recommend dedup keys, blocking and a match threshold.

    `plan_recommendations` returns the remaining fields of the same recommendation.
    """
    return recommend(with_roles(_profile_raw_tables(spark, data_dir))).select(
        "table_name",
        "total_rows",
        "entity_type",
        "confidence",
        array_join("dedup_keys", ",").alias("dedup_keys"),
        "blocking_strategy",
        "window_size",
        "dedup_strategy",
        "fuzzy_threshold",
    )


def plan_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend quality rules, relaxed match keys, a sort key and candidate keys for each table."""
    rule_names = transform(
        "quality_rules", lambda rule: concat_ws("_", rule.column_name, rule.rule)
    )
    array_columns = ("key_candidates", "name_keys", "loose_keys")
    return recommend(with_roles(_profile_raw_tables(spark, data_dir))).select(
        "table_name",
        *(array_join(name, ",").alias(name) for name in array_columns),
        "sort_key",
        array_join(rule_names, ",").alias("quality_rules"),
    )


def _profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: load_repartitioned(spark, data_dir, name) for name in RECORD_TABLES}
    return profile(
        {name: df.select(*business_columns(df)) for name, df in tables.items()}
    )
