"""Ranking and running aggregates that never send an entire table or hot key to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from kinfold.functions.text import ColumnOrName
from kinfold.operators.staging import (
    materialize,
    materialize_measured,
    create_small_table,
)

PARTITION_COLUMN = "_slice"
_POSITION_COLUMN = "_place_in_slice"

# Maximum size of a top-k result that is ranked in a single task.
MAX_TOP_ROWS = 100_000
# Keys with more rows than this are treated as hot and split across tasks.
HOT_KEY_ROWS = 200_000

# Aggregates that can span partitions, each paired with a function to merge two partial results.
_RUNNING_AGGREGATES: dict[
    str, tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]
] = {
    "sum": (F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key sends at most `limit` rows
    from each map task. The leading hash makes the sort cheaper when keys share a long prefix.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).where(
        col(rank_column) <= limit
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order_by` values (nulls last)."""
    return top_per_key(df, keys, [desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, rank_column: str
) -> DataFrame:
    """Return the global top `limit` rows, numbered from 1. Each task emits only its top rows."""
    if limit > MAX_TOP_ROWS:
        return with_row_number(df, order_by, rank_column).where(
            col(rank_column) <= limit
        )
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    **deferred_columns: Column,
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` should end with a unique column.

    Each range partition is numbered by its own task, and only partition counts are collected.
    Range partitioning scans the input twice, so expensive `deferred_columns` are added afterwards.
    """
    partitioned_df = materialize(
        _range_partition(df, order_by).withColumns(deferred_columns)
    )
    partition_sizes = sorted(partitioned_df.groupBy(PARTITION_COLUMN).count().collect())
    start_offsets = accumulate((size for _, size in partition_sizes), initial=1)
    offsets_df = create_small_table(
        df.sparkSession,
        [
            (partition_id, start)
            for (partition_id, _), start in zip(partition_sizes, start_offsets)
        ],
        f"{PARTITION_COLUMN} int, _start bigint",
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), PARTITION_COLUMN)
    return joined_df.select(
        *df.columns,
        *deferred_columns,
        (col("_start") + col(_POSITION_COLUMN)).alias(name),
    )


@dataclass(frozen=True)
class Ordered:
    """Rows ordered within each key, with hot keys split into evenly sized range partitions.

    `border_keys` holds the hashes of the keys that start a partition. Only they can span partitions.
    Non-hot keys all get partition id -1 and cost no more than a regular window function.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    border_keys: Sequence[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_key_rows: int = HOT_KEY_ROWS,
    ) -> "Ordered":
        """Materialize `df` and range-partition the keys that have more than `hot_key_rows` rows."""
        df, key_hash = materialize(df), xxhash64(*keys)
        key_counts = df.groupBy(key_hash.alias("_hot")).count()
        hot_keys = materialize_measured(
            key_counts.where(col("count") > hot_key_rows).select("_hot")
        )
        if not hot_keys.count:
            return cls(df.withColumn(PARTITION_COLUMN, lit(-1)), keys, order_by, [])
        hot_df, regular_df = (
            df.join(hot_keys.for_join, key_hash == col("_hot"), how)
            for how in ("semi", "anti")
        )
        is_boundary = (col(PARTITION_COLUMN) > 0) & (col(_POSITION_COLUMN) == 0)
        observation = Observation()
        partitioned_df = _range_partition(hot_df, [key_hash, *keys, *order_by]).observe(
            observation, collect_set(when(is_boundary, key_hash)).alias("hashes")
        )
        combined_df = materialize(partitioned_df.drop(_POSITION_COLUMN)).union(
            regular_df.withColumn(PARTITION_COLUMN, lit(-1))
        )
        return cls(combined_df, keys, order_by, observation.get["hashes"])

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal partition id."""
        return self.sliced.drop(PARTITION_COLUMN)

    def where(self, condition: Column) -> "Ordered":
        """Filter rows, preserving their partition ids."""
        return replace(self, sliced=self.sliced.where(condition))

    def stored(self, *drop_columns: str) -> "Ordered":
        """Materialize without `drop_columns` to avoid recomputation in later passes."""
        return replace(self, sliced=materialize(self.sliced.drop(*drop_columns)))

    def running(
        self,
        name: str,
        agg_type: str,
        value: Column,
        *,
        inclusive: bool = True,
        backward: bool = False,
    ) -> "Ordered":
        """Add the running "sum", "min" or "max" of `value` over each key's preceding rows.

        `backward` uses the following rows instead, and `inclusive` includes the current row. Each
        partition is aggregated separately, then merged with the key's result from prior partitions.
        """
        aggregate, combine = _RUNNING_AGGREGATES[agg_type]
        direction = desc if backward else asc
        window = (
            Window.partitionBy(xxhash64(*self.keys), PARTITION_COLUMN, *self.keys)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )
        df, prior_aggregate = self.sliced, lit(None)
        if self.border_keys:
            join_condition = struct(PARTITION_COLUMN, *self.keys) == col("_carried_to")
            df = df.join(
                broadcast(self._carried(aggregate, value, direction)),
                join_condition,
                "left",
            )
            prior_aggregate = col("_carried")
        result = df.withColumn(
            name, combine(aggregate(value).over(window), prior_aggregate)
        )
        return replace(self, sliced=result.drop("_carried_to", "_carried"))

    def _carried(
        self, aggregate: Callable, value: Column, direction: Callable
    ) -> DataFrame:
        """Aggregate each boundary key over its preceding partitions.

        Only one key can cross a boundary, so the result has at most one row per partition.
        """
        preceding_partitions = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(PARTITION_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.sliced.where(xxhash64(*self.keys).isin(*self.border_keys))
            .groupBy(PARTITION_COLUMN, *self.keys)
            .agg(aggregate(value).alias("_gathered"))
            .select(
                struct(PARTITION_COLUMN, *self.keys).alias("_carried_to"),
                aggregate(col("_gathered"))
                .over(preceding_partitions)
                .alias("_carried"),
            )
            .where(isnotnull("_carried"))
        )


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort `df`, adding each row's partition id and 0-based position in it.

    Materialize the result before use, because the sampled range boundaries can change on a retry.
    """
    # The lower 33 bits of this id are documented to be the row number within the partition.
    position = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return partitioned_df.withColumns(
        {PARTITION_COLUMN: spark_partition_id(), _POSITION_COLUMN: position}
    )
