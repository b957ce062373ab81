"""Find the best match for each incoming record among the existing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from kinfold.functions.numbers import round_score
from kinfold.operators import fuzzy
from kinfold.operators.fuzzy import MatchRule
from kinfold.operators.joins import join_lookup
from kinfold.operators.ranking import top_per_key
from kinfold.operators.staging import materialize, materialize_measured


def best_matches(
    incoming: DataFrame, existing: DataFrame, block_key: Column, rule: MatchRule
) -> DataFrame:
    """Add `match_count`, `matched_id` and `_match_confidence` to each incoming record.

    `existing` comes from `fuzzy.with_value_key`. Self-matches (same id) are excluded. The best match
    has the highest confidence, with ties broken by lowest id. Both sides are deduplicated by value
    before matching, so duplicate records add no comparisons.
    """
    probes = materialize(
        fuzzy.distinct_values(fuzzy.with_value_key(incoming, block_key, rule), rule)
    )
    candidates = materialize(fuzzy.filter_to_probe_blocks(existing, probes))
    matches = fuzzy.match_across(
        probes, fuzzy.distinct_values(candidates, rule), col("_block"), rule
    )
    scores = matches.select("id_left", "id_right", "_match_confidence")
    value_matches = materialize_measured(
        scores.toDF("_values", "_group", "_match_confidence")
    )
    members = candidates.select("id", col("_values").alias("_group"))
    self_match_flags = value_matches.for_join.select(
        "_values", "_group", lit(1).alias("_itself")
    )
    enriched = incoming.withColumn("_values", fuzzy.value_key(block_key, rule))
    enriched = join_lookup(
        join_lookup(enriched, members, ["id"]), self_match_flags, ["_values", "_group"]
    )
    enriched = join_lookup(
        enriched, _summarize_matches(value_matches.rows, members), ["_values"]
    )
    best_match = when(col("_best.id") == col("id"), col("_next")).otherwise(
        col("_best")
    )
    return enriched.select(
        *incoming.columns,
        (coalesce("_matches", lit(0)) - coalesce("_itself", lit(0))).alias(
            "match_count"
        ),
        best_match["id"].alias("matched_id"),
        best_match["_match_confidence"].alias("_match_confidence"),
    )


def _summarize_matches(value_matches: DataFrame, members: DataFrame) -> DataFrame:
    """Return the match count and top two matches per probe value, as one may be a self-match."""
    with_group_sizes = join_lookup(
        value_matches, members.groupBy("_group").count(), ["_group"]
    )
    candidates = join_lookup(
        value_matches, top_per_key(members, ["_group"], ["id"], 2, "_rank"), ["_group"]
    )
    top_two = top_per_key(
        candidates,
        ["_values"],
        [round_score("_match_confidence").desc(), "id"],
        2,
        "_rank",
    )
    candidate = struct("id", "_match_confidence")
    return (
        top_two.unionByName(with_group_sizes, allowMissingColumns=True)
        .groupBy("_values")
        .agg(
            F.sum("count").alias("_matches"),
            F.min(when(col("_rank") == 1, candidate)).alias("_best"),
            F.min(when(col("_rank") == 2, candidate)).alias("_next"),
        )
    )
