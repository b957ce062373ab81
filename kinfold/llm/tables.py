"""Helpers for loading, deduplicating and joining the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from kinfold.operators.joins import join_lookup
from kinfold.operators.ranking import latest_per_key
from kinfold.operators.staging import materialize_measured
from kinfold.session import get_broadcast_threshold

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def load(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read `columns` from `<data_dir>/<name>.parquet`, defaulting to those listed in `COLUMNS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(
        *(columns or COLUMNS[name])
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep one row per `key`, with the greatest `order_by` value. All null-key rows are kept.

    Duplicates are detected from the key column alone, so a table without any is never shuffled.
    """
    key_counts = df.select(key).dropna().groupBy(key).count()
    duplicate_keys = materialize_measured(
        key_counts.where(col("count") > 1).select(key)
    )
    if not duplicate_keys.count:
        return df
    packed = df.select(key, struct("*").alias("row"))
    duplicates = join_lookup(packed, duplicate_keys.for_join, [key], "left_semi")
    unique_rows = join_lookup(packed, duplicate_keys.for_join, [key], "left_anti")
    return unique_rows.union(
        latest_per_key(duplicates, [key], [f"row.{order_by}"])
    ).select("row.*")


def join_results(df: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Left-join narrow `results` onto a wide table, replacing non-key columns of the same name."""
    result_columns = [name for name in results.columns if name != key]
    return df.drop(*result_columns).join(results.hint("shuffle_hash"), key, "left")


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table with a join hint that avoids sorting the wide side.

    Uses a broadcast join if the measured size is within the session's broadcast threshold, and a
    shuffle hash join otherwise.
    """
    materialized = materialize_measured(lookup)
    can_broadcast = materialized.size <= get_broadcast_threshold(lookup.sparkSession)
    return materialized.rows.hint("broadcast" if can_broadcast else "shuffle_hash")
