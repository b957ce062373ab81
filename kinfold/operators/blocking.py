"""Blocking strategies that reduce the number of candidate pairs to compare.

A membership table has one row per `id` and `_block_key`. Records with a null key are excluded.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    substring,
    to_json,
    upper,
    when,
)

from kinfold.functions.numbers import pair_count, percent, safe_divide, sum_or_zero
from kinfold.functions.text import ColumnOrName, as_column, as_condition
from kinfold.operators.dedup import fingerprint
from kinfold.operators.evaluation import distinct_labels
from kinfold.operators.joins import (
    suffix_join_sides,
    join_pair_records,
    order_pair_ids,
    tiled_self_join,
)
from kinfold.operators.ranking import with_row_number
from kinfold.operators.staging import materialize
from kinfold.session import get_shuffle_partitions

TILE_ROWS = 1000
ANY_PASS = "any"


def block_key(*parts: ColumnOrName) -> Column:
    """Build a collision-free composite string key from `parts`, or null if any part is null."""
    serialized = to_json(array(*(as_column(part).cast("string") for part in parts)))
    return when(reduce(and_, map(isnotnull, parts)), serialized)


def standard_blocks(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Create one block per distinct combination of values in `columns`, keyed by its fingerprint."""
    non_null = records.where(reduce(and_, map(isnotnull, columns)))
    return non_null.select("id", fingerprint(columns).alias("_block_key"))


def window_blocks(records: DataFrame, sort_key: str, size: int) -> DataFrame:
    """Create sliding-window blocks in `sort_key` order, each overlapping the next by half of `size`."""
    ranked = with_row_number(
        records.where(isnotnull(sort_key)).select("id", sort_key),
        [sort_key, "id"],
        "rank",
    )
    block_ids = (
        expr(f"(rank - {shift}) div {size}").cast("string") for shift in (0, size // 2)
    )
    return ranked.select(
        "id", explode(array_distinct(array(*block_ids))).alias("_block_key")
    )


def prefix_blocks(
    records: DataFrame, column: str, lengths: Sequence[int] = (3, 5)
) -> DataFrame:
    """Create one block per uppercase prefix of each length. Shorter values are used in full."""
    prefixes = array(*(substring(upper(column), 1, length) for length in lengths))
    non_null = records.where(isnotnull(column))
    return non_null.select("id", explode(array_distinct(prefixes)).alias("_block_key"))


def block_statistics(memberships: DataFrame, group_column: str) -> DataFrame:
    """Compute block size statistics and the comparison reduction ratio per `group_column` value."""
    block_stats = (
        memberships.groupBy(group_column, "_block_key")
        .agg(count("*").alias("size"))
        .groupBy(group_column)
        .agg(
            count("*").alias("num_blocks"),
            F.min("size").alias("min_block_size"),
            F.max("size").alias("max_block_size"),
            F.round(avg("size"), 2).alias("avg_block_size"),
            F.sum(pair_count("size")).alias("blocked_comparisons"),
        )
    )
    records = memberships.groupBy(group_column).agg(
        count_distinct("id").alias("total_records")
    )
    total_pairs = pair_count("total_records")
    return records.join(block_stats, group_column).select(
        *records.columns,
        "num_blocks",
        "min_block_size",
        "max_block_size",
        "avg_block_size",
        total_pairs.alias("original_comparisons"),
        "blocked_comparisons",
        percent(total_pairs - col("blocked_comparisons"), total_pairs).alias(
            "reduction_ratio_pct"
        ),
    )


def neighbor_pairs(
    records: DataFrame,
    sort_keys: Sequence[str],
    window: int,
    **expensive_columns: Column,
) -> DataFrame:
    """Return sorted-neighborhood pairs at most `window` rows apart, earlier record on the left.

    Sorted rows are split into buckets of `2 * window`, and each bucket is joined only with itself
    and the next `window` rows. The cost is linear and free of skew, however many records share a
    sort key. `expensive_columns` are added by `with_row_number`.
    """
    ranked = with_row_number(records, [*sort_keys, "id"], "_place", **expensive_columns)
    buckets = array(
        *(expr(f"(_place - {shift}) div {2 * window}") for shift in (0, window))
    )
    replicated = ranked.withColumn("_stretch", explode(array_distinct(buckets)))
    partitioned = replicated.repartition(
        get_shuffle_partitions(records.sparkSession), "_stretch"
    )
    left, right = suffix_join_sides(partitioned, partitioned, "_stretch")
    gap = col("_place_right") - col("_place_left")
    # Reference both sides: a one-sided predicate would be pushed below the shuffle they share.
    starts_in_bucket = expr(
        f"least(_place_left, _place_right) div {2 * window} = _stretch"
    )
    pairs = left.join(right.hint("merge"), "_stretch").where(
        gap.between(1, window) & starts_in_bucket
    )
    return pairs.drop("_stretch", "_place_left", "_place_right")


def multipass_pairs(
    records: DataFrame, passes: Mapping[str, Column], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return distinct pairs that share a `block_key` in any pass, with a `by_<pass>` flag per pass.

    A pair is emitted only by the first pass that finds it, so no shuffle is needed to deduplicate.
    The output is quadratic in block size, so use this only when you need the pairs themselves. Use
    `pass_quality` to count them and `fuzzy.match_in_blocks` to find matches.
    """
    pass_names = list(passes)
    pairs = pairs_sharing_key(
        materialize(_pass_keys(records, passes)), pass_names, lit(True), tile_rows
    )
    flags = (
        keys_match.alias(f"by_{name}")
        for name, keys_match in key_agreement_flags(pass_names).items()
    )
    return order_pair_ids(pairs.select("id_left", "id_right", *flags))


def pairs_sharing_key(
    keyed: DataFrame, key_columns: Sequence[str], condition: Column, tile_rows: int
) -> DataFrame:
    """Return distinct pairs of materialized records that match on any key and satisfy `condition`."""
    members = (
        keyed.select("*", posexplode(array(*key_columns)).alias("_pass", "_key"))
        .where(isnotnull("_key"))
        .withColumn("_key", concat_ws(":", "_pass", "_key"))
    )
    first_pass = coalesce(
        *(
            when(keys_match, i)
            for i, keys_match in enumerate(key_agreement_flags(key_columns).values())
        )
    )
    return tiled_self_join(
        members, "_key", (col("_pass_left") == first_pass) & condition, tile_rows
    )


def key_agreement_flags(key_columns: Sequence[str]) -> dict[str, Column]:
    """Map each key column to a flag that is true when its left and right values are equal."""
    return {
        name: as_condition(col(f"{name}_left") == col(f"{name}_right"))
        for name in key_columns
    }


def pass_quality(
    records: DataFrame, passes: Mapping[str, Column], labelled_pairs: DataFrame
) -> DataFrame:
    """Compute the candidate count, recall and precision of each pass and of their union ("any").

    `labelled_pairs` has `id_left`, `id_right` and `is_match`. Candidate pairs are never generated:
    they are counted from block sizes, and a labelled pair is a candidate if its two keys are equal.
    """
    pass_names = list(passes)
    keyed = materialize(_pass_keys(records, passes))
    agreement_flags = key_agreement_flags(pass_names)
    agreement_flags[ANY_PASS] = reduce(or_, agreement_flags.values())
    pass_metrics = (
        struct(
            lit(name).alias("blocking_pass"),
            count_if("is_match").alias("true_matches"),
            count_if(keys_match & col("is_match")).alias("matches_found"),
            count_if(keys_match).alias("labelled_candidates"),
        )
        for name, keys_match in agreement_flags.items()
    )
    label_counts = join_pair_records(distinct_labels(labelled_pairs), keyed).agg(
        array(*pass_metrics).alias("passes")
    )
    return (
        label_counts.select(inline("passes"))
        .join(_candidate_counts(keyed, pass_names), "blocking_pass")
        .select(
            "blocking_pass",
            "candidate_pairs",
            "true_matches",
            "matches_found",
            "labelled_candidates",
            safe_divide("matches_found", "true_matches").alias("blocking_recall"),
            safe_divide("matches_found", "labelled_candidates").alias(
                "blocking_precision"
            ),
        )
    )


def _pass_keys(records: DataFrame, passes: Mapping[str, Column]) -> DataFrame:
    return records.select("id", *(key.alias(name) for name, key in passes.items()))


def _candidate_counts(keyed: DataFrame, pass_names: Sequence[str]) -> DataFrame:
    """Count candidate pairs per pass, and across all passes using inclusion-exclusion."""
    non_null_key_count = sum(isnotnull(name).cast("int") for name in pass_names)
    blocks = (
        keyed.cube(*pass_names)
        .agg(
            pair_count(count("*")).alias("_pairs"),
            (len(pass_names) - bit_count(grouping_id())).alias("_passes"),
        )
        .where((col("_passes") > 0) & (non_null_key_count == col("_passes")))
    )
    pairs = col("_pairs")
    is_single_pass = col("_passes") == 1
    terms = {name: when(is_single_pass & isnotnull(name), pairs) for name in pass_names}
    terms[ANY_PASS] = when(col("_passes") % 2 == 1, pairs).otherwise(-pairs)
    counts = (
        struct(
            lit(name).alias("blocking_pass"), sum_or_zero(term).alias("candidate_pairs")
        )
        for name, term in terms.items()
    )
    return blocks.agg(array(*counts).alias("passes")).select(inline("passes"))
