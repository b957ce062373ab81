"""Survivorship: merge each cluster's records into one golden record, attribute by attribute.

Members need `id`, `_cluster_id`, `updated_at` and `source_system`. Every rule is an aggregation.
Very large clusters use map-side partial aggregation, so no single task receives all their members.
Other clusters' members are shuffled directly, as they are far smaller than their candidate structs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    sha2,
    struct,
    when,
    xxhash64,
)

from kinfold.functions.json_text import to_json
from kinfold.functions.numbers import percent, safe_divide, sum_or_zero
from kinfold.functions.preferences import (
    SortOrder,
    as_sort_key,
    prefer_latest,
    prefer_by_ranking,
)
from kinfold.functions.text import as_condition
from kinfold.operators.joins import join_lookup
from kinfold.operators.ranking import HOT_KEY_ROWS
from kinfold.operators.staging import materialize_measured

RANKINGS = ("most_recent", "longest", "most_complete", "prefer_source")
STRATEGIES = (*RANKINGS, "most_frequent", "custom")


@dataclass(frozen=True)
class SurvivorshipRule:
    """A rule for selecting one golden record attribute. Non-null values always take precedence.

    - "most_recent": from the member with the latest `updated_at`.
    - "longest": the longest value.
    - "most_complete": from the member with the fewest nulls among `completeness_of`.
    - "prefer_source": from the member whose source comes first in `source_priority`.
    - "most_frequent": the most common value; without a tie-breaker, ties go to the smallest value.
    - "custom": the result of `aggregate` over the members, for example `F.min("price")`.

    `tie_breaker` is one of the first four. Remaining ties go to the smallest id. Values shorter
    than `min_length` and members last updated before `updated_since` are excluded, and
    `fallback` is used if no eligible value remains.
    """

    attribute: str
    strategy: str = "most_recent"
    tie_breaker: str | None = None
    source_priority: Sequence[str] = ()
    completeness_of: Sequence[str] = ()
    min_length: int | None = None
    updated_since: datetime | None = None
    fallback: object = None
    aggregate: Column | None = None

    def __post_init__(self) -> None:
        strategies = (self.strategy, self.tie_breaker)
        if self.strategy not in STRATEGIES or self.tie_breaker not in (None, *RANKINGS):
            raise ValueError(
                f"{self.attribute}: unknown strategy or tie-breaker in {strategies}"
            )
        if (self.strategy == "custom") != (self.aggregate is not None):
            raise ValueError(
                f"{self.attribute}: an aggregate belongs with the custom strategy"
            )
        if "prefer_source" in strategies and not self.source_priority:
            raise ValueError(f"{self.attribute}: prefer_source needs a source_priority")
        if "most_complete" in strategies and not self.completeness_of:
            raise ValueError(f"{self.attribute}: most_complete needs completeness_of")

    def eligible_value(self) -> Column:
        """Return a member's value, or null if the rule excludes it."""
        is_eligible = lit(True)
        if self.min_length is not None:
            is_eligible &= length(self.attribute) >= self.min_length
        if self.updated_since is not None:
            is_eligible &= col("updated_at") >= lit(self.updated_since)
        return when(is_eligible, col(self.attribute))

    def candidate(self) -> Column:
        """Build a member's (rank, value, source) struct; the minimum candidate is selected."""
        value = self.eligible_value()
        sort_order = self._ranking(self.strategy) + self._ranking(self.tie_breaker) or [
            value
        ]
        candidate = struct(
            as_sort_key([*sort_order, col("id")]).alias("rank"),
            value.alias("value"),
            col("source_system").alias("source"),
        )
        return when(isnotnull(value), candidate)

    def _ranking(self, strategy: str | None) -> SortOrder:
        match strategy:
            case "most_recent":
                return prefer_latest("updated_at")
            case "longest":
                return [-length(self.attribute)]
            case "most_complete":
                return [
                    sum(isnull(column).cast("int") for column in self.completeness_of)
                ]
            case "prefer_source":
                return prefer_by_ranking("source_system", self.source_priority)
            case _:
                return []


def golden_records(
    members: DataFrame,
    rules: Sequence[SurvivorshipRule],
    with_conflicts: bool = False,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per cluster with `golden_id`, each attribute and its `<attribute>_source`.

    `_source_record_count` counts the members. `_confidence_score` is their minimum
    `_link_confidence`, defaulting to 1. `with_conflicts` adds `_<attribute>_conflict`, which flags
    multiple distinct values. `members` is read several times, so it should be materialized.
    Clusters with more than `hot_key_rows` members are never shuffled whole to a single task.
    """
    if "_link_confidence" not in members.columns:
        members = members.withColumn("_link_confidence", lit(None).cast("double"))
    hashed = _with_cluster_hash(members)
    sizes = hashed.groupBy("_hash").count()
    hot_keys = materialize_measured(
        sizes.where(col("count") > hot_key_rows).select("_hash")
    )
    if not hot_keys.count:
        return _build_golden_records(
            hashed.repartition("_hash", "_cluster_id"), rules, with_conflicts
        )
    skewed, non_skewed = (
        join_lookup(hashed, hot_keys.for_join, ["_hash"], how)
        for how in ("semi", "anti")
    )
    repartitioned = non_skewed.repartition("_hash", "_cluster_id")
    return _build_golden_records(repartitioned, rules, with_conflicts).union(
        _build_golden_records(skewed, rules, with_conflicts)
    )


def _build_golden_records(
    members: DataFrame, rules: Sequence[SurvivorshipRule], with_conflicts: bool
) -> DataFrame:
    frequency_rules = [rule for rule in rules if rule.strategy == "most_frequent"]
    conflicts = {
        conflict_flag(r): _has_conflict(r.attribute) for r in rules if with_conflicts
    }
    aggregates = {
        **{
            r.attribute: _surviving_value(r)
            for r in rules
            if r.strategy != "most_frequent"
        },
        **conflicts,
        "_source_record_count": count("*"),
        "_confidence_score": coalesce(F.min("_link_confidence"), lit(1.0)),
    }
    clusters = _aggregate_by_cluster(members, aggregates)
    if frequency_rules:
        clusters = clusters.join(
            _select_most_frequent_values(members, frequency_rules),
            ["_hash", "_cluster_id"],
            "left",
        )
    columns = []
    for rule in rules:
        survivor = col(rule.attribute)
        columns.append(
            coalesce(survivor["value"], lit(rule.fallback)).alias(rule.attribute)
        )
        columns.append(survivor["source"].alias(f"{rule.attribute}_source"))
    return clusters.select(
        col("_cluster_id").alias("golden_id"),
        *columns,
        "_source_record_count",
        "_confidence_score",
        *conflicts,
    )


def state_digest(rules: Sequence[SurvivorshipRule]) -> Column:
    """Hash a golden record's attributes and member count for change detection."""
    state = struct(*(rule.attribute for rule in rules), "_source_record_count")
    return sha2(to_json(state), 256)


def select_survivorship_columns(
    records: DataFrame, rules: Sequence[SurvivorshipRule]
) -> DataFrame:
    """Select only the columns the rules need. A custom rule may read any, so it keeps them all."""
    if any(rule.strategy == "custom" for rule in rules):
        return records
    required_columns = {
        name for rule in rules for name in (rule.attribute, *rule.completeness_of)
    }
    required_columns |= {"id", "updated_at", "source_system"}
    return records.select(
        *(name for name in records.columns if name in required_columns)
    )


def conflict_flag(rule: SurvivorshipRule) -> str:
    """Return the name of the `golden_records` column that flags conflicts in the attribute."""
    return f"_{rule.attribute}_conflict"


def build_field_history(
    members: DataFrame, rules: Sequence[SurvivorshipRule]
) -> DataFrame:
    """Return one row per member and attribute, with the source and selected values as strings."""
    golden = golden_records(members, rules, with_conflicts=True).select(
        col("golden_id").alias("_cluster_id"),
        *(col(rule.attribute).alias(f"_{rule.attribute}_chosen") for rule in rules),
        *map(conflict_flag, rules),
    )

    def build_entry(rule: SurvivorshipRule) -> Column:
        source_value = col(rule.attribute)
        selected_value = col(f"_{rule.attribute}_chosen")
        return struct(
            lit(rule.attribute).alias("field_name"),
            col("_cluster_id").alias("golden_id"),
            "source_system",
            source_value.cast("string").alias("source_value"),
            selected_value.cast("string").alias("selected_value"),
            lit(rule.strategy).alias("strategy"),
            as_condition(source_value == selected_value).alias("is_selected"),
            col(conflict_flag(rule)).alias("has_conflict"),
        )

    joined = join_lookup(members, golden, ["_cluster_id"])
    return joined.select("id", inline(array(*map(build_entry, rules))))


def compression_metrics() -> dict[str, Column]:
    """Return aggregates over golden records: source count, golden count and compression ratio."""
    source_count = sum_or_zero("_source_record_count")
    golden_count = count("*")
    return {
        "source_entities": source_count,
        "golden_records": golden_count,
        "compression_ratio_pct": percent(source_count - golden_count, source_count),
    }


def summarize_golden_records(
    members: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of compression, largest cluster, completeness and conflicts.

    A golden field is populated if any member has a value, so survivorship does not need to run.
    """
    clusters = _aggregate_by_cluster(
        _with_cluster_hash(members),
        {
            "_source_record_count": count("*"),
            "filled": sum((count(name) > 0).cast("int") for name in attributes),
            "conflicts": sum(_has_conflict(name).cast("int") for name in attributes),
        },
    )
    metrics = compression_metrics()
    field_count = count("*") * len(attributes)
    return clusters.agg(
        metrics["golden_records"].alias("golden_records"),
        metrics["source_entities"].alias("source_entities"),
        coalesce(F.max("_source_record_count"), lit(0)).alias("largest_cluster"),
        metrics["compression_ratio_pct"].alias("compression_ratio_pct"),
        safe_divide(F.sum("filled"), field_count).alias("completeness"),
        safe_divide(F.sum("conflicts"), field_count).alias("conflict_rate"),
    )


def _with_cluster_hash(members: DataFrame) -> DataFrame:
    return members.withColumn("_hash", xxhash64("_cluster_id"))


def _aggregate_by_cluster(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Aggregate by cluster. The leading hash makes the sort cheap when ids share a long prefix."""
    by_cluster = df.groupBy("_hash", "_cluster_id")
    return by_cluster.agg(*(value.alias(name) for name, value in aggregates.items()))


def _has_conflict(attribute: str) -> Column:
    return as_condition(F.min(attribute) != F.max(attribute))


def _surviving_value(rule: SurvivorshipRule) -> Column:
    if rule.aggregate is None:
        return F.min(rule.candidate())
    return struct(
        rule.aggregate.alias("value"), lit(None).cast("string").alias("source")
    )


def _select_most_frequent_values(
    members: DataFrame, rules: Sequence[SurvivorshipRule]
) -> DataFrame:
    """Select each cluster's surviving candidate for every "most_frequent" attribute.

    Counts are first aggregated by cluster, attribute and value, so no task holds a whole cluster.
    """
    rule_indices = range(len(rules))
    exploded = members.withColumn("_slot", explode(lit(list(rule_indices)))).select(
        "_hash",
        "_cluster_id",
        "_slot",
        *(
            when(col("_slot") == n, rules[n].candidate()).alias(f"offer{n}")
            for n in rule_indices
        ),
    )
    candidates = [col(f"offer{n}") for n in rule_indices]
    values = [
        candidate["value"].alias(f"value{n}") for n, candidate in enumerate(candidates)
    ]
    best_candidates = [
        F.min(candidate).alias(f"offer{n}") for n, candidate in enumerate(candidates)
    ]
    by_value = exploded.groupBy(
        xxhash64("_cluster_id", "_slot"), "_hash", "_cluster_id", *values
    )
    value_counts = by_value.agg(count("*").alias("votes"), *best_candidates)
    survivors = {
        rule.attribute: min_by(
            candidate,
            when(isnotnull(candidate), struct(-col("votes"), candidate["rank"])),
        )
        for rule, candidate in zip(rules, candidates)
    }
    return _aggregate_by_cluster(value_counts, survivors)
