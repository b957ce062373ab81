"""Skew-resistant joins that keep tasks small when one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from kinfold.operators.staging import materialize_measured
from kinfold.session import get_shuffle_partitions

SIDES = ("left", "right")
TILE_COLUMNS = ("_tile_row", "_tile_column")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if the join does not
    share its shuffles with an aggregate or window on the same key. Prefixing the join key with
    its hash gives the join its own shuffles, and makes its sort cheaper when keys share a long
    prefix.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    schema = df.schema
    lookup_hash = xxhash64(
        *(col(lookup_keys[key]).try_cast(schema[key].dataType) for key in keys)
    )
    join_conditions = [
        xxhash64(*keys) == lookup_hash,
        *(col(k) == col(lookup_keys[k]) for k in keys),
    ]
    return df.join(lookup.withColumnsRenamed(lookup_keys), join_conditions, how).drop(
        *lookup_keys.values()
    )


def suffix_columns(df: DataFrame, side: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Rename every column not in `exclude` to `<column>_<side>`."""
    return df.toDF(
        *(name if name in exclude else f"{name}_{side}" for name in df.columns)
    )


def suffix_join_sides(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add `_left` and `_right` suffixes to all columns except the join key."""
    return suffix_columns(left, "left", [key]), suffix_columns(right, "right", [key])


def pair_columns(name: str) -> tuple[Column, Column]:
    """Return the `<name>_left` and `<name>_right` columns of a pair table."""
    return col(f"{name}_left"), col(f"{name}_right")


def order_pair_ids(pairs: DataFrame) -> DataFrame:
    """Put each pair's smaller id in `id_left`. Other columns are not swapped."""
    ids = pair_columns("id")
    return pairs.withColumns({"id_left": least(*ids), "id_right": greatest(*ids)})


def join_pair_records(
    pairs: DataFrame, records: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each pair to its two records, adding `<column>_left` and `<column>_right` columns."""
    for side in SIDES:
        pairs = join_lookup(pairs, suffix_columns(records, side), [f"id_{side}"], how)
    return pairs


def labelled_union(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the tables, prepending a `label_column` with each row's source table name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def group_sizes(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows per key on each side, as `rows_left` and `rows_right`."""
    tagged_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    return tagged_df.groupBy(key).agg(
        count_if("is_left").alias("rows_left"),
        count_if(~col("is_left")).alias("rows_right"),
    )


def tile(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int, triangle: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Partition the inputs of a many-to-many join into tiles of about `tile_rows` rows per side.

    Each side of a hot key is salted by the hash of its id (`id_left`, `id_right`) and replicated
    for each salt of the other side, so every row pair of a key lands in exactly one tile. Both
    results are partitioned by the key and `TILE_COLUMNS`. The partition count is fixed because
    AQE sizes tasks by their input, while this join's cost grows with its output. With `triangle`,
    tiles below the diagonal are skipped, since in a self-join they mirror those above it.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    sides = replicate_to_tiles(left, right, key, tile_rows, triangle)
    return tuple(df.repartition(num_partitions, key, *TILE_COLUMNS) for df in sides)


def replicate_to_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_rows: int,
    triangle: bool,
    max_growth: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides as described in `tile`, without repartitioning.

    Tile size grows with the square root of a side's row count, up to `max_growth * tile_rows`.
    """
    size_ratios = {side: col(f"rows_{side}") / tile_rows for side in SIDES}
    salt_counts = {
        s: ceil(greatest(n / max_growth, sqrt(n), lit(1)))
        for s, n in size_ratios.items()
    }
    hot_keys = materialize_measured(
        group_sizes(left, right, key)
        .where(greatest("rows_left", "rows_right") > tile_rows)
        .select(
            key,
            *(
                count.cast("int").alias(f"_salts_{side}")
                for side, count in salt_counts.items()
            ),
        )
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_tile, other_tile = (
            TILE_COLUMNS[SIDES.index(name)] for name in (side, other_side)
        )
        own_salt_count = other_salt_count = lit(1)
        if hot_keys.count:
            df = join_lookup(df, hot_keys.for_join, [key])
            own_salt_count, other_salt_count = (
                coalesce(f"_salts_{s}", lit(1)) for s in (side, other_side)
            )
        return (
            df.withColumn(own_tile, pmod(F.hash(f"id_{side}"), own_salt_count))
            .withColumn(other_tile, explode(sequence(lit(0), other_salt_count - 1)))
            .where(lit(not triangle) | (col("_tile_row") <= col("_tile_column")))
            .drop("_salts_left", "_salts_right")
        )

    return assign_tiles(left, "left", "right"), assign_tiles(right, "right", "left")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column, tile_rows: int
) -> DataFrame:
    """Inner join on `key` and `condition`, splitting hot keys into tiles."""
    left, right = tile(left, right, key, tile_rows)
    joined_df = left.join(right.hint("merge"), [key, *TILE_COLUMNS])
    return joined_df.where(condition).drop(*TILE_COLUMNS)


def tiled_self_join(
    df: DataFrame, key: str, condition: Column, tile_rows: int
) -> DataFrame:
    """Self-join on `key` and `condition`. Each pair of distinct ids appears once, in either order."""
    left, right = tile(*suffix_join_sides(df, df, key), key, tile_rows, triangle=True)
    is_canonical_pair = (col("_tile_row") < col("_tile_column")) | (
        col("id_left") < col("id_right")
    )
    joined_df = left.join(right.hint("merge"), [key, *TILE_COLUMNS])
    return joined_df.where(is_canonical_pair & condition).drop(*TILE_COLUMNS)
