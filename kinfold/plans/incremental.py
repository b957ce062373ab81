"""Incremental clustering that processes only new and changed records.

Links are stored between value keys (`fuzzy.value_key`), not between ids. Whether two keys match
never changes, so a stored link stays valid as long as both its keys are in use. A run compares
only previously unseen keys, and reclusters only where a record or a link changed.
The result is the same as a single run over all deliveries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kinfold.entities.spec import KeyBlocking
from kinfold.operators import fuzzy
from kinfold.operators.clustering import connected_components, filter_valid_links
from kinfold.operators.distribution import golden_changes
from kinfold.operators.fuzzy import MatchRule
from kinfold.operators.joins import join_lookup
from kinfold.operators.sifting import join_sparse_lookup, split_by_bloom_filter
from kinfold.operators.staging import (
    materialize,
    materialize_counted,
    materialize_measured,
)
from kinfold.operators.standardization import standardize
from kinfold.operators.survivorship import SurvivorshipRule, golden_records
from kinfold.sources.lake import Lake

_LINK_KEY = ("id_left", "id_right")


@dataclass(frozen=True)
class ClusterStore:
    """An entity's stored records, links and clusters."""

    lake: Lake
    entity: str
    forms: Mapping[str, Column]
    blocks: KeyBlocking
    rule: MatchRule
    row_key: str = "row_no"

    @property
    def records_table(self) -> str:
        """The table of records with their `golden_id`. Publishing it commits a run."""
        return f"gold/{self.entity}_clustered"

    @property
    def links_table(self) -> str:
        """The table of all value key matches found so far. Links to unused keys are harmless."""
        return f"silver/{self.entity}_value_links"

    def update(self, deliveries: DataFrame) -> DataFrame:
        """Upsert deliveries and return all stored records, each with its `golden_id`.

        Rows that are no newer than the stored version are ignored, so updates are idempotent.
        """
        incoming = standardize(deliveries, self.forms, self.row_key).select(
            "id",
            self.row_key,
            "updated_at",
            "source_system",
            *self.forms,
            fuzzy.value_key(self.blocks.key(), self.rule).alias("_values"),
        )
        if not self.lake.exists(self.records_table):
            return self._start(materialize(incoming))
        existing = self.lake.read(self.records_table)
        upserts, upsert_count = materialize_counted(self._newer(incoming, existing))
        return self._extend(existing, upserts) if upsert_count else existing

    def _start(self, records: DataFrame) -> DataFrame:
        values = fuzzy.distinct_values(self._matchable(records), self.rule)
        matches = fuzzy.match_in_blocks(values, col("_block"), self.rule)
        links = self.lake.append_new(
            matches.select(*_LINK_KEY), self.links_table, _LINK_KEY
        )
        return self.lake.publish(_clustered(records, links), self.records_table)

    def _extend(self, existing: DataFrame, upserts: DataFrame) -> DataFrame:
        """Apply `upserts` and recluster. Each carries the `golden_id` of any record it replaces."""
        new_links = materialize(self._new_links(existing, upserts))
        links = self.lake.append_new(new_links, self.links_table, _LINK_KEY)
        affected_keys = materialize_measured(
            upserts.select("_values").union(new_links.select("id_right")).distinct()
        )
        linked_clusters = join_sparse_lookup(
            existing, affected_keys, ["_values"], "left_semi"
        ).select("golden_id")
        unaffected, affected = _split_by_keys(
            existing, upserts.select("golden_id").union(linked_clusters)
        )
        unchanged_members = join_lookup(
            affected, upserts.select("id"), ["id"], "left_anti"
        )
        to_recluster = materialize(
            unchanged_members.unionByName(upserts).drop("golden_id")
        )
        active_keys = materialize_measured(
            to_recluster.select(col("_values").alias("id")).distinct()
        )
        reclustered = _clustered(
            to_recluster, filter_valid_links(links, active_keys.for_join)
        )
        return self.lake.publish(
            unaffected.unionByName(reclustered), self.records_table
        )

    def _new_links(self, existing: DataFrame, upserts: DataFrame) -> DataFrame:
        """Find matches for the value keys that appear in no existing record."""
        incoming = self._matchable(upserts)
        candidates = fuzzy.filter_to_probe_blocks(self._matchable(existing), incoming)
        existing_values = materialize(fuzzy.distinct_values(candidates, self.rule))
        new_values = materialize(
            fuzzy.distinct_values(incoming, self.rule).join(
                existing_values, "id", "left_anti"
            )
        )
        matches = fuzzy.match_across(
            new_values, existing_values.union(new_values), col("_block"), self.rule
        )
        return matches.select(*_LINK_KEY).where("id_left != id_right")

    def _newer(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        version = struct("updated_at", self.row_key)
        existing_versions = existing.select("id", "golden_id", version.alias("_stored"))
        joined = join_lookup(incoming, existing_versions, ["id"])
        return joined.where(isnull("_stored") | (version > col("_stored"))).drop(
            "_stored"
        )

    def _matchable(self, records: DataFrame) -> DataFrame:
        return records.where(isnotnull("_values")).withColumn(
            "_block", self.blocks.key()
        )


def compare_runs(
    before: DataFrame, after: DataFrame, row_key: str = "row_no"
) -> DataFrame:
    """Diff two `ClusterStore.update` results: both golden ids and `record_state` per record."""
    previous = before.select(
        "id",
        col("golden_id").alias("previous_golden_id"),
        col(row_key).alias("_previous_row"),
    )
    state = (
        when(isnull("previous_golden_id"), "new")
        .when(col(row_key) != col("_previous_row"), "changed")
        .otherwise("unchanged")
    )
    return after.join(previous, "id", "left").select(
        "id", "golden_id", "previous_golden_id", state.alias("record_state")
    )


def build_change_events(
    before: DataFrame,
    after: DataFrame,
    rules: Sequence[SurvivorshipRule],
    fields: Mapping[str, str],
    row_key: str = "row_no",
) -> DataFrame:
    """Return the `golden_changes` between two runs. Unchanged clusters skip survivorship."""
    membership = materialize(compare_runs(before, after, row_key))
    changed = membership.where(
        "record_state != 'unchanged' OR golden_id != previous_golden_id"
    )
    golden_ids = explode(array("golden_id", "previous_golden_id")).alias("golden_id")
    affected_ids = materialize_measured(changed.select(golden_ids).distinct())
    membership, *snapshots = (
        join_sparse_lookup(df, affected_ids, ["golden_id"], "left_semi")
        for df in (membership, before, after)
    )
    golden = (
        golden_records(df.withColumnRenamed("golden_id", "_cluster_id"), rules)
        for df in snapshots
    )
    return golden_changes(membership, *golden, fields)


def _split_by_keys(records: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (unmatched, matched) by `keys`. Most unmatched rows avoid the shuffle."""
    lookup = materialize_measured(keys.distinct())
    candidates, non_candidates = split_by_bloom_filter(records, lookup, keys.columns)
    flags = lookup.for_join.withColumn("_is_listed", lit(True))
    flagged = materialize(join_lookup(candidates, flags, keys.columns))
    splits = (
        flagged.where(predicate("_is_listed")) for predicate in (isnull, isnotnull)
    )
    false_positives, matched = (df.drop("_is_listed") for df in splits)
    return non_candidates.union(false_positives), matched


def _clustered(records: DataFrame, links: DataFrame) -> DataFrame:
    """Add `golden_id`: the minimum id among the stored records with equal or connected value keys.

    Cluster labels are computed from ids and keys only, so singleton records need no shuffle.
    """
    components = connected_components(links).toDF("_values", "_component")
    groups = records.dropna(subset="_values").groupBy("_values")
    group_stats = groups.agg(F.min("id").alias("id"), count("*").alias("size")).join(
        components, "_values", "left"
    )
    non_singletons = materialize(
        group_stats.where(isnotnull("_component") | (col("size") > 1)).select(
            "_values", "id", coalesce("_component", "_values").alias("_component")
        )
    )
    golden_ids = non_singletons.groupBy("_component").agg(
        F.min("id").alias("golden_id")
    )
    labels = materialize_measured(
        join_lookup(non_singletons, golden_ids, ["_component"]).select(
            "_values", "golden_id"
        )
    )
    labeled = join_sparse_lookup(records, labels, ["_values"])
    return labeled.withColumn("golden_id", coalesce("golden_id", "id"))
