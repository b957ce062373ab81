"""Table compaction with Z-ordering for data skipping on multiple columns."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, getbit, lit, when, xxhash64

from kinfold.sources.filesystem import FileSystem
from kinfold.sources.lake import Lake

TARGET_FILE_BYTES = 128 * 2**20

_SAMPLE_ROWS_PER_STEP = 50
_MAX_BITS = 10


def repartition_by_z_order(
    df: DataFrame, columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition `df` into evenly sized partitions, Z-ordered by `columns`.

    Values are mapped to quantile buckets from a fixed-size sample, so columns of any orderable type
    and any distribution have equal weight. Rows with the same Z-value are distributed by row hash.
    """
    bits = min(
        math.ceil(math.log2(num_partitions) / len(columns)) + 2,
        _MAX_BITS,
        62 // len(columns),
    )
    fraction = min(_SAMPLE_ROWS_PER_STEP * 2**bits / max(df.count(), 1), 1.0)
    sample = df.select(*columns).sample(fraction, seed=0).toArrow()
    bucketed_df = df.withColumn("_spread", xxhash64(*df.columns))
    for column in columns:
        bucketed_df = _with_quantile_bucket(
            bucketed_df, column, sample[column].drop_null().sort(), bits
        )
    z_value = lit(0).cast("bigint")
    for bit in reversed(range(bits)):
        for column in columns:
            z_value = z_value * 2 + getbit(f"_quantile_{column}", lit(bit))
    return (
        bucketed_df.withColumn("_z", z_value)
        .repartitionByRange(num_partitions, "_z", "_spread")
        .sortWithinPartitions("_z")
        .select(*df.columns)
    )


def compact(
    lake: Lake,
    table: str,
    compacted_table: str,
    cluster_by: Sequence[str],
    min_files: int = 1,
    max_files: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish a compacted, Z-ordered copy of a table. The source files are left unchanged."""
    size_bytes = FileSystem(lake.spark, lake.root).size(lake.folder(table))
    num_files = max(math.ceil(size_bytes / TARGET_FILE_BYTES), min_files)
    clustered_df = repartition_by_z_order(
        lake.read(table, schema), cluster_by, min(num_files, max_files or num_files)
    )
    return lake.publish(clustered_df, compacted_table)


def _with_quantile_bucket(
    df: DataFrame, column: str, sample: pa.ChunkedArray, bits: int
) -> DataFrame:
    """Add each value's quantile bucket (one of 2**bits) by binary search over a sorted sample."""
    num_buckets = 2**bits
    bucket_col = f"_quantile_{column}"
    df = df.withColumn(bucket_col, lit(0))
    if not len(sample):
        return df
    lower_bounds = lit(
        [sample[len(sample) * i // num_buckets].as_py() for i in range(num_buckets)]
    )
    for bit in reversed(range(bits)):
        candidate = col(bucket_col) + 2**bit
        meets_bound = get(lower_bounds, candidate) <= col(column)
        df = df.withColumn(
            bucket_col, when(meets_bound, candidate).otherwise(col(bucket_col))
        )
    return df
