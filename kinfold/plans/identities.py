"""Stable golden ids across runs, and the version history of their golden records.

A golden id is issued for a cluster's minimum record id, its anchor, and stays tied to that record
even if the cluster gains a smaller id or splits. When clusters merge, the earliest issued id
survives and the others are permanently retired and redirected to it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import materialize
from kinfold.operators.survivorship import (
    SurvivorshipRule,
    golden_records,
    state_digest,
)
from kinfold.plans.incremental import ClusterStore

# `successor` is the active id that an id resolves to. An active id is its own successor.
_GOLDEN_IDS_SCHEMA = (
    "golden_id string, anchor string, issued_run int, retired_run int, successor string"
)


@dataclass(frozen=True)
class GoldenRegistry:
    """Tracks a `ClusterStore`'s golden ids and, given survivorship `rules`, record versions."""

    clusters: ClusterStore
    rules: Sequence[SurvivorshipRule] = ()

    def run(self, run_number: int, deliveries: DataFrame) -> None:
        """Process deliveries as run `run_number`, which must exceed all earlier run numbers.

        A completed run is skipped, and an interrupted run is safe to retry.
        """
        lake = self.clusters.lake
        log_table = f"operations/{self.clusters.entity}_registry_runs"
        if (
            not lake.read_log(log_table, "number int")
            .where(col("number") >= run_number)
            .isEmpty()
        ):
            return
        clustered = self.clusters.update(deliveries).withColumnRenamed(
            "golden_id", "label"
        )
        members = self._identify(clustered, run_number)
        if self.rules:
            self._record_versions(
                members.withColumnRenamed("golden_id", "_cluster_id"), run_number
            )
            self.restore(run_number)
        lake.log(log_table, [{"number": run_number}])

    def crosswalk(self) -> DataFrame:
        """Return the active `golden_id` for each `id`. `id_kind` is "record" or "retired"."""
        return self.clusters.lake.read(self._table("crosswalk"))

    def versions(self) -> DataFrame:
        """Return all golden record versions, each valid from `from_run` to `to_run` (exclusive)."""
        return self.clusters.lake.read(self._table("golden_versions"))

    def as_of(self, run_number: int) -> DataFrame:
        """Return the golden table as of the end of the given run."""
        is_open = isnull("to_run") | (col("to_run") > run_number)
        return (
            self.versions()
            .where((col("from_run") <= run_number) & is_open)
            .drop("to_run")
        )

    def restore(self, run_number: int) -> DataFrame:
        """Publish the golden table as of the given run, leaving the version history unchanged."""
        return self.clusters.lake.publish(self.as_of(run_number), self._table("golden"))

    def _table(self, name: str) -> str:
        return f"gold/{self.clusters.entity}_{name}"

    def _identify(self, clustered: DataFrame, run_number: int) -> DataFrame:
        """Issue and retire ids, publish the crosswalk, and assign each record its `golden_id`."""
        lake = self.clusters.lake
        current_run = lit(run_number)
        existing_ids = lake.read(self._table("golden_ids"), _GOLDEN_IDS_SCHEMA)
        anchors = clustered.select(col("id").cast("string").alias("anchor"), "label")
        active_ids = materialize(
            existing_ids.where(isnull("retired_run")).join(anchors, "anchor")
        )
        earliest_id = F.min(struct("issued_run", "golden_id"))["golden_id"].alias(
            "kept"
        )
        assignments = materialize(
            clustered.where(col("id") == col("label"))
            .join(active_ids.groupBy("label").agg(earliest_id), "label", "left")
            .select("label", "kept")
            .withColumn("heir", coalesce("kept", concat_ws(":", current_run, "label")))
        )
        successors = join_lookup(active_ids, assignments, ["label"]).select(
            col("golden_id").alias("successor"), "heir"
        )
        retirement_run = when(col("heir") != col("golden_id"), current_run)
        updated_ids = join_lookup(existing_ids, successors, ["successor"]).withColumns(
            {
                "retired_run": coalesce("retired_run", retirement_run),
                "successor": col("heir"),
            }
        )
        new_ids = assignments.where(isnull("kept")).select(
            "heir", col("label").cast("string"), current_run, lit(None), "heir"
        )
        all_ids = lake.publish(
            updated_ids.drop("heir").union(new_ids), self._table("golden_ids")
        )

        members = join_lookup(
            clustered, assignments.drop("kept").toDF("label", "golden_id"), ["label"]
        )
        if self.rules:
            members = materialize(members.drop("label", "_values"))
        record_id = col("id").cast("string")
        records = members.select(lit("record"), record_id, "golden_id", lit(None))
        retired_ids = all_ids.dropna().select(
            lit("retired"), "golden_id", "successor", "retired_run"
        )
        crosswalk = records.union(retired_ids).toDF(
            "id_kind", "id", "golden_id", "retired_run"
        )
        lake.publish(crosswalk, self._table("crosswalk"))
        return members

    def _record_versions(self, members: DataFrame, run_number: int) -> None:
        """Apply SCD Type 2 updates: close changed or retired versions, open changed or new ones."""
        lake = self.clusters.lake
        table = self._table("golden_versions")
        now = current_timestamp()
        snapshot = materialize(
            golden_records(members, self.rules).select(
                "golden_id",
                lit(1).alias("version"),
                lit(run_number).alias("from_run"),
                lit(None).cast("int").alias("to_run"),
                *(rule.attribute for rule in self.rules),
                "_source_record_count",
                state_digest(self.rules).alias("_state"),
                now.alias("_created_at"),
                now.alias("_updated_at"),
            )
        )
        history = lake.read(table, snapshot.schema)
        current, closed = (
            history.where(predicate("to_run")) for predicate in (isnull, isnotnull)
        )
        before, after = (
            df.select("golden_id", struct(*snapshot.columns).alias(name))
            for name, df in (("old", current), ("new", snapshot))
        )
        old, new = col("old"), col("new")
        has_changed = ~old["_state"].eqNullSafe(new["_state"])
        existing_version = old.withField("to_run", when(has_changed, run_number))
        next_version = new.withField(
            "version", coalesce(old["version"] + 1, new["version"])
        ).withField("_created_at", coalesce(old["_created_at"], new["_created_at"]))
        versions = inline(
            array_compact(array(existing_version, when(has_changed, next_version)))
        )
        lake.publish(
            closed.union(before.join(after, "golden_id", "full").select(versions)),
            table,
        )
