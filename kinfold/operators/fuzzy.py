"""Similarity joins on the mean edit similarity of several fields, with no false negatives.

A pair matches if the sum of its fields' normalized edit distances (edit distance divided by the
longer length) is within a fixed budget. Three lossless optimizations avoid comparing all pairs:

1. Each field has a 64-bit sketch of its bigrams. An edit changes at most two bigrams, so a few
   bitwise operations give a lower bound that skips most edit distance computations.
2. In a large block, a record is compared only to those with one of its rarest chunks (`chunks`).
3. Records with identical values are compared once (`value_groups`), except in small blocks where
   every pair has to be returned anyway.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    bit_count,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sha2,
    shiftright,
    substring,
    to_json,
    unhex,
    when,
)

from kinfold.functions.numbers import (
    SCORE_DECIMALS,
    round_score,
    safe_divide,
    sum_or_zero,
)
from kinfold.functions.similarity import field_similarity
from kinfold.functions.text import empty_to_null
from kinfold.operators.blocking import TILE_ROWS, neighbor_pairs
from kinfold.operators.chunk_tiles import TILE_GROWTH, find_candidate_pairs
from kinfold.operators.chunks import explode_chunk_keys
from kinfold.operators.joins import (
    SIDES,
    suffix_join_sides,
    join_lookup,
    pair_columns,
    group_sizes,
    order_pair_ids,
    tiled_join,
)
from kinfold.operators.staging import (
    with_column_once,
    materialize,
    materialize_measured,
)
from kinfold.operators.value_groups import expand_links_to_pairs, build_group_links
from kinfold.session import get_shuffle_partitions

AUTO_MERGE_THRESHOLD = 0.95
REVIEW_THRESHOLD = 0.80

# Above this multiple of `tile_rows`, records have more tiles than chunk keys, so join on chunk key.
MAX_TILED_BLOCK = 64 * TILE_GROWTH

# Value keys are in every shuffle, so truncate them. Collision probability is < 1e-19 for 10**12 keys.
_KEY_BYTES = 18


@dataclass(frozen=True)
class MatchRule:
    """Two records match if their unweighted mean field similarity is at least `threshold`.

    `weights` sets each field's weight in `_match_confidence` and defaults to equal weights.
    """

    fields: Sequence[str]
    threshold: float
    weights: Sequence[float] | None = None

    def __post_init__(self) -> None:
        if not self.fields or not 0 < self.threshold <= 1:
            raise ValueError(
                "a match rule needs fields and a threshold above 0 and at most 1"
            )
        if self.weights is not None and len(self.weights) != len(self.fields):
            raise ValueError("a match rule needs one weight per field")

    @property
    def allowance(self) -> float:
        """The maximum total normalized edit distance of a match, including a rounding tolerance."""
        return len(self.fields) * (1 - self.threshold + 10**-SCORE_DECIMALS)

    def similarities(self) -> dict[str, Column]:
        """Return a similarity expression per field, comparing `<field>_left` to `<field>_right`."""
        return {
            f"sim_{name}": field_similarity(*pair_columns(name)) for name in self.fields
        }


def tier(
    score: Column,
    auto_merge: float = AUTO_MERGE_THRESHOLD,
    review: float = REVIEW_THRESHOLD,
) -> Column:
    """Classify a pair's score as "auto_merge", "review" or "reject". Null scores are rejected."""
    return (
        when(score >= auto_merge, "auto_merge")
        .when(score >= review, "review")
        .otherwise("reject")
    )


def match_metrics(pair_count: Column) -> dict[str, Column]:
    """Return aggregate metrics for a match table in which each row represents `pair_count` pairs."""
    return {
        "fuzzy_candidate_pairs": sum_or_zero(pair_count),
        "fuzzy_avg_confidence": safe_divide(
            F.sum(pair_count * col("_match_confidence")), F.sum(pair_count)
        ),
    }


def match_neighbors(
    records: DataFrame, sort_key: str, window: int, rule: MatchRule
) -> DataFrame:
    """Find matches at most `window` rows apart in `sort_key` order (sorted neighborhood method)."""
    sortable = _select_match_fields(
        records.where(isnotnull(sort_key)), rule, col(sort_key).alias("_sort")
    )
    pairs = neighbor_pairs(sortable, ["_sort"], window, **_sketches(rule))
    return order_pair_ids(_score_pairs(pairs.where(_matches(rule)), rule))


def match_in_blocks(
    records: DataFrame,
    blocking_key: Column,
    rule: MatchRule,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find all matching pairs that share a non-null `blocking_key`, with `id_left` < `id_right`."""
    blocked = _prepare_blocked_records(records, blocking_key, rule)
    condition = _ids_ordered() & _matches(rule)
    block_sizes = blocked.groupBy("_block").count()
    large_blocks = materialize_measured(
        block_sizes.where(col("count") > tile_rows).select("_block")
    )
    if not large_blocks.count:
        return _score_pairs(_compare_directly(blocked, blocked, condition), rule)
    small_df, large_df = (
        join_lookup(blocked, large_blocks.for_join, ["_block"], how)
        for how in ("anti", "semi")
    )
    links = materialize(link_in_blocks(large_df, col("_block"), rule, tile_rows))
    return _score_pairs(_compare_directly(small_df, small_df, condition), rule).union(
        expand_links_to_pairs(links, tile_rows)
    )


def match_across(
    probes: DataFrame,
    reference: DataFrame,
    blocking_key: Column,
    rule: MatchRule,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Match probes (`id_left`) against all reference records (`id_right`) in the same block."""
    left, right = (
        _prepare_blocked_records(records, blocking_key, rule)
        for records in (probes, reference)
    )
    return _similar_pairs(left, right, rule, tile_rows)


def value_key(blocking_key: Column, rule: MatchRule) -> Column:
    """Hash a record's blocking key and match fields, or return null if it can never match.

    Records with the same value key match each other and the same set of other records.
    """
    values = _compared_values(rule)
    non_null_count = sum(isnotnull(value).cast("int") for value in values)
    is_matchable = round_score(non_null_count / len(values)) >= rule.threshold
    digest = sha2(to_json(array(blocking_key.cast("string"), *values)), 256)
    truncated_digest = base64(substring(unhex(digest), 1, _KEY_BYTES))
    return when(isnotnull(blocking_key) & is_matchable, truncated_digest)


def link_in_blocks(
    records: DataFrame,
    blocking_key: Column,
    rule: MatchRule,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the same matches as `match_in_blocks`, encoded as `value_groups` links.

    A group of n duplicates needs n - 1 links instead of n(n - 1) / 2 pairs.
    """

    def match_representatives(representatives: DataFrame) -> DataFrame:
        blocked = _prepare_blocked_records(representatives, col("_block"), rule)
        return _similar_pairs(blocked, blocked, rule, tile_rows)

    keyed_df = materialize(with_value_key(records, blocking_key, rule))
    return build_group_links(
        keyed_df, match_representatives, lambda pairs: _with_scores(pairs, rule)
    )


def with_value_key(
    records: DataFrame, blocking_key: Column, rule: MatchRule
) -> DataFrame:
    """Return matchable records with `id`, the match fields, `_block` and `_values` (`value_key`)."""
    projected_df = _select_match_fields(records, rule, blocking_key.alias("_block"))
    keyed_df = with_column_once(projected_df, "_values", value_key(col("_block"), rule))
    return keyed_df.where(isnotnull("_values"))


def distinct_values(keyed_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Deduplicate the output of `with_value_key` by value key, using that key as the `id`."""
    return keyed_df.select(
        col("_values").alias("id"), "_block", *rule.fields
    ).distinct()


def filter_to_probe_blocks(keyed_df: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep records that share a `_block` with a probe. With few probes, records are not shuffled."""
    probe_blocks = materialize_measured(probes.select("_block").distinct())
    return join_lookup(keyed_df, probe_blocks.for_join, ["_block"], "left_semi")


def sketch_columns(name: str) -> dict[str, Column]:
    """Return a string column's length and bigram sketch, named as `least_loss` expects."""
    sketch_sql = (
        f"coalesce(aggregate(sequence(1, length(`{name}`)), 0L, "
        f"(bits, i) -> bits | shiftleft(1L, hash(substr(`{name}`, i, 2)))), 0L)"
    )
    length = coalesce(F.length(name), lit(0))
    return {f"_length_{name}": length, f"_sketch_{name}": expr(sketch_sql)}


def least_loss(name: str) -> Column:
    """Return a lower bound on a field's normalized edit distance, from its lengths and sketches."""
    (left_sketch, right_sketch), lengths = pair_columns(
        f"_sketch_{name}"
    ), pair_columns(f"_length_{name}")
    shared_bits = bit_count(left_sketch.bitwiseAND(right_sketch))
    unmatched_bits = (
        greatest(bit_count(left_sketch), bit_count(right_sketch)) - shared_bits
    )
    min_edits = greatest(
        shiftright(unmatched_bits + 1, 1), F.abs(lengths[0] - lengths[1])
    )
    return min_edits / greatest(*lengths, lit(1))


def _ids_ordered() -> Column:
    return col("id_left") < col("id_right")


def _compared_values(rule: MatchRule) -> list[Column]:
    return [empty_to_null(col(name).cast("string")) for name in rule.fields]


def _select_match_fields(
    records: DataFrame, rule: MatchRule, extra_column: Column
) -> DataFrame:
    values = (
        value.alias(name) for value, name in zip(_compared_values(rule), rule.fields)
    )
    return records.select("id", *values, extra_column)


def _sketches(rule: MatchRule) -> dict[str, Column]:
    return {
        key: value
        for name in rule.fields
        for key, value in sketch_columns(name).items()
    }


def _prepare_blocked_records(
    records: DataFrame, blocking_key: Column, rule: MatchRule
) -> DataFrame:
    """Add sketches and materialize, then drop records with no block or too many nulls to match."""
    null_count = sum(isnull(name).cast("int") for name in rule.fields)
    sketched_df = materialize(
        _select_match_fields(records, rule, blocking_key.alias("_block")).withColumns(
            _sketches(rule)
        )
    )
    return sketched_df.where(isnotnull("_block") & (null_count <= rule.allowance))


def _matches(rule: MatchRule) -> Column:
    """Build the match predicate for a pair, evaluating the cheap sketch bound first."""
    return _could_match(rule) & _is_similar(rule)


def _could_match(rule: MatchRule) -> Column:
    return sum(map(least_loss, rule.fields)) <= rule.allowance


def _is_similar(rule: MatchRule) -> Column:
    similarity = sum(rule.similarities().values()) / len(rule.fields)
    return round_score(similarity) >= rule.threshold


def _score_pairs(pairs: DataFrame, rule: MatchRule) -> DataFrame:
    non_id_columns = set(pairs.columns) - {"id_left", "id_right"}
    return _with_scores(pairs, rule).drop(*non_id_columns)


def _with_scores(pairs: DataFrame, rule: MatchRule) -> DataFrame:
    similarities = rule.similarities()
    weights = rule.weights or [1 / len(rule.fields)] * len(rule.fields)
    return pairs.withColumns(similarities).withColumns(
        {
            "_aggregate_similarity": sum(map(col, similarities)) / len(rule.fields),
            "_match_confidence": sum(
                w * col(name) for w, name in zip(weights, similarities)
            ),
        }
    )


def _similar_pairs(
    left: DataFrame, right: DataFrame, rule: MatchRule, tile_rows: int
) -> DataFrame:
    """Match and score two materialized, blocked DataFrames. Self-joins put the smaller id first.

    A block uses chunk-based candidate search if either side has more than `tile_rows` records.
    For smaller blocks, direct comparison is cheaper.
    """
    pair_filter = _ids_ordered() if left is right else lit(True)
    row_counts = pair_columns("rows")
    large_blocks = materialize_measured(
        group_sizes(left, right, "_block").where(greatest(*row_counts) > tile_rows)
    )
    if not large_blocks.count:
        return _score_pairs(
            _compare_directly(left, right, pair_filter & _matches(rule)), rule
        )

    def filter_sides(
        block_filter: Column, how: str = "left_semi"
    ) -> tuple[DataFrame, DataFrame]:
        blocks = large_blocks.for_join.where(block_filter).select("_block")
        probes = join_lookup(left, blocks, ["_block"], how)
        return probes, (
            probes if left is right else join_lookup(right, blocks, ["_block"], how)
        )

    is_oversized = least(*row_counts) > MAX_TILED_BLOCK * tile_rows
    candidates = find_candidate_pairs(
        *filter_sides(~is_oversized), rule.fields, rule.allowance, tile_rows
    )
    if not large_blocks.rows.where(is_oversized).isEmpty():
        is_candidate = (
            pair_filter
            & _could_match(rule)
            & (col("_block_left") == col("_block_right"))
        )
        chunk_sides = suffix_join_sides(
            *explode_chunk_keys(
                *filter_sides(is_oversized), rule.fields, rule.allowance
            ),
            "_piece",
        )
        chunk_pairs = tiled_join(*chunk_sides, "_piece", is_candidate, tile_rows)
        candidates = candidates.union(chunk_pairs.select(candidates.columns).distinct())
    chunk_matches = _score_pairs(candidates.where(_is_similar(rule)), rule)
    direct_matches = _compare_directly(
        *filter_sides(lit(True), "left_anti"), pair_filter & _matches(rule)
    )
    return _score_pairs(direct_matches, rule).union(
        order_pair_ids(chunk_matches) if left is right else chunk_matches
    )


def _compare_directly(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        df.repartition(num_partitions, "_block")
        for df in suffix_join_sides(left, right, "_block")
    )
    return left.join(right.hint("merge"), "_block").where(condition)
