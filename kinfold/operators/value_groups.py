"""Compact representation of matches for tables with many duplicate values.

Records with equal `_values` form a group, represented by its minimum id (`_leader`), and only
representatives are compared. In a link table, `_pairs` is the number of matching record pairs that
a link represents, and `_link` is the link type:

- "copy" links a representative to another member. A group's copy links cover all its pairs;
- "groups" links two representatives and covers the cross product of their groups;
- "records" represents a single pair.

The links produce the same clusters and minimum scores as the full set of pairs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from kinfold.functions.numbers import pair_count
from kinfold.functions.text import as_condition
from kinfold.operators.blocking import TILE_ROWS
from kinfold.operators.joins import (
    SIDES,
    join_lookup,
    join_pair_records,
    pair_columns,
    order_pair_ids,
    tiled_join,
)
from kinfold.operators.ranking import latest_per_key
from kinfold.operators.staging import materialize, materialize_measured

Transform = Callable[[DataFrame], DataFrame]


def build_group_links(
    records: DataFrame, find_matches: Transform, with_scores: Transform
) -> DataFrame:
    """Build links from materialized records with `id` and `_values`. Each must match itself.

    `find_matches` returns the matches within a subset of the records. `with_scores` adds the same
    score columns to a table of pairs that has every column as `<column>_left` and `<column>_right`.
    """
    group_stats = records.groupBy("_values").agg(
        F.min("id").alias("_leader"),
        F.max("id").alias("_last"),
        count("*").alias("_size"),
    )
    duplicate_groups = materialize_measured(
        group_stats.where(col("_size") > 1)
    ).for_join
    grouped = materialize(join_lookup(records, duplicate_groups, ["_values"]))
    is_duplicate = as_condition(col("id") != col("_leader"))

    matches = find_matches(grouped.where(~is_duplicate).select(*records.columns))
    left_size, right_size = (coalesce(size, lit(1)) for size in pair_columns("_size"))
    matches_with_sizes = join_pair_records(
        matches, duplicate_groups.select(col("_leader").alias("id"), "_size"), "left"
    )
    group_links = matches_with_sizes.select(
        *matches.columns,
        (left_size * right_size).alias("_pairs"),
        lit("groups").alias("_link"),
    )

    implied_pair_count = when(
        col("id") == col("_last"), pair_count(col("_size") - 1)
    ).otherwise(0)
    copy_links = grouped.where(is_duplicate).withColumns(
        {f"{name}_{side}": col(name) for name in records.columns for side in SIDES}
        | {
            "id_left": col("_leader"),
            "_pairs": 1 + implied_pair_count,
            "_link": lit("copy"),
        }
    )
    return group_links.union(with_scores(copy_links).select(*group_links.columns))


def matches_to_links(matches: DataFrame) -> DataFrame:
    """Convert matches to links that each represent a single pair."""
    return matches.withColumns(
        {"_pairs": lit(1).cast("bigint"), "_link": lit("records")}
    )


def expand_links_to_pairs(links: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Expand materialized links into scored pairs. The output is quadratic in group size."""
    link_type, (left, right) = col("_link"), pair_columns("id")
    copy_links = links.where(link_type == "copy")
    is_single_pair = (link_type != "copy") & (col("_pairs") == 1)
    self_links = latest_per_key(copy_links, ["id_left"], ["id_right"]).withColumn(
        "id_right", left
    )
    pairs = materialize(
        links.where((link_type == "groups") & ~is_single_pair).union(self_links)
    )
    representatives = pairs.select(explode(array(left, right)).alias("id")).distinct()
    members = materialize(
        representatives.select("id", "id")
        .union(copy_links.select(left, right))
        .toDF("_group", "id_right")
    )
    # Each pass expands the right id to the members of its group, then swaps left and right.
    for condition in (lit(True), (link_type != "copy") | (left < right)):
        grouped = pairs.withColumnRenamed("id_right", "_group")
        expanded = tiled_join(grouped, members, "_group", condition, tile_rows)
        pairs = expanded.withColumns({"id_left": right, "id_right": left}).select(
            *links.columns
        )
    return (
        links.where(is_single_pair).union(order_pair_ids(pairs)).drop("_pairs", "_link")
    )
