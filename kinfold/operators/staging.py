"""Helpers for checkpointing, creating and collecting small tables, and running concurrent jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode_outer,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.session import get_broadcast_threshold, get_checkpoint_dir

Result = TypeVar("Result")

MAX_MODELS = 1000
CONCURRENT_JOBS = 8

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame as a join's lookup side, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_measured(keys_df: DataFrame) -> MeasuredFrame:
    """Materialize a table of keys, measuring its row count and size in the same pass.

    Spark has no reliable size estimate for checkpointed data. Without one, it would shuffle the
    other side of a join before discovering that this side is small.
    """
    lengths = (octet_length(keys_df[name].cast("string")) for name in keys_df.columns)
    row_bytes = sum(coalesce(length, lit(0)) + _BYTES_PER_FIELD for length in lengths)
    observation = Observation()
    materialized_df = materialize(
        keys_df.observe(
            observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    return MeasuredFrame(
        materialized_df, observation.get["rows"], observation.get["bytes"] or 0
    )


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining it into every filter that uses it."""
    return df.withColumn(name, explode_outer(array(expression)))


def repartition_if_needed(materialized_df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized table by `key` if it has at most half as many partitions as cores.

    A table with more partitions is returned unchanged.
    """
    cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return (
        materialized_df.repartition(cores, key)
        if 2 * materialized_df.rdd.getNumPartitions() <= cores
        else materialized_df
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_values(
    df: DataFrame, column: str, max_values: int = MAX_MODELS
) -> list:
    """Collect the sorted, distinct non-null values of a column that gets one model per value.

    Raises `ValueError` if there are more than `max_values`.
    """
    values = df.select(column).dropna().distinct().take(max_values + 1)
    if len(values) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values")
    return sorted(value for (value,) in values)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so that their short stages share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
