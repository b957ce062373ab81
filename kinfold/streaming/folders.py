"""File sources and sinks for Structured Streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kinfold.sources.lake import Lake


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files that land in a directory as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def build_checkpointed_writer(
    stream_df: DataFrame, lake: Lake, name: str, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to the lake under `name` and resumes from there.

    With a trigger `interval` such as "30 seconds", the query keeps running. Without one, it
    processes all available data and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_stream(
    stream_df: DataFrame,
    lake: Lake,
    table: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a table. Spark's file sink provides exactly-once semantics."""
    writer = build_checkpointed_writer(stream_df, lake, table, interval).partitionBy(
        *partition_by
    )
    return writer.start(lake.path(table), "parquet")
