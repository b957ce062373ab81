"""Jobs that turn scored pairs into clusters, and clusters into golden records."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, when

from kinfold.entities import customer
from kinfold.entities.common import POSTAL_AREA_BLOCKING
from kinfold.functions.dates import parse_iso_date, utc_midnight
from kinfold.functions.text import is_not_blank
from kinfold.jobs.shared import (
    NOW,
    load_accepted_customer_pairs,
    build_customer_cluster_members,
    load_standardized_customers,
    split_by_cutoffs,
    scored_pairs,
)
from kinfold.operators import clustering, judging, stewardship, survivorship
from kinfold.operators.joins import join_lookup, join_pair_records
from kinfold.operators.splitting import split_clusters
from kinfold.operators.staging import materialize, materialize_measured
from kinfold.operators.survivorship import SurvivorshipRule
from kinfold.plans import stages
from kinfold.plans.identities import GoldenRegistry
from kinfold.plans.incremental import ClusterStore
from kinfold.sources.inputs import load, load_repartitioned
from kinfold.sources.lake import Lake

TRUSTED_SOURCES = ("crm", "erp", "support_system")

# Rows that land before the first cutoff belong to run 1, and so on.
RUN_CUTOFFS = (utc_midnight(2025, 5, 1), utc_midnight(2025, 9, 1))


def cluster_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Assign each customer id to a cluster: its connected component over the accepted pairs."""
    ids = _load_customer_ids(spark, data_dir)
    links = clustering.filter_valid_links(
        load_accepted_customer_pairs(spark, data_dir), ids
    )
    clusters = clustering.with_cluster_size(clustering.assign_clusters(ids, links))
    return Lake(spark, lake_dir).publish(clusters, "gold/customer_clusters")


def golden_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Sequence[SurvivorshipRule] = customer.SURVIVORSHIP,
) -> DataFrame:
    """Build one golden record per customer cluster, recording the source of each attribute."""
    golden = stages.merge(
        Lake(spark, lake_dir),
        "customer",
        build_customer_cluster_members(spark, data_dir),
        rules,
    )
    return golden.drop("_created_at", "_updated_at")


def golden_trusted_sources(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Build golden customers using source priority, tie-breakers, constraints and a custom rule."""
    rules = (
        SurvivorshipRule(
            "full_name_std", "prefer_source", "most_recent", TRUSTED_SOURCES
        ),
        SurvivorshipRule("phone_std", "most_recent", "prefer_source", TRUSTED_SOURCES),
        SurvivorshipRule("email_std", "most_frequent", "most_recent"),
        SurvivorshipRule(
            "address_street", "longest", min_length=10, fallback="UNKNOWN"
        ),
        SurvivorshipRule(
            "annual_revenue", "most_recent", updated_since=now - timedelta(days=365)
        ),
        SurvivorshipRule(
            "first_created", "custom", aggregate=F.min(parse_iso_date("created_date"))
        ),
    )
    golden = golden_customers(spark, data_dir, lake_dir, rules)
    return golden.select("golden_id", *(rule.attribute for rule in rules))


def golden_field_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append an audit trail of every source value and the surviving value per golden attribute."""
    lake = Lake(spark, lake_dir)
    field_history = survivorship.build_field_history(
        build_customer_cluster_members(spark, data_dir), customer.SURVIVORSHIP
    )
    return lake.append(
        field_history, f"audit/customer_field_history/_run_id={lake.run_id}"
    )


def golden_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize golden customers in one row: compression, largest cluster, completeness, conflicts."""
    return survivorship.summarize_golden_records(
        build_customer_cluster_members(spark, data_dir), customer.ATTRIBUTES
    )


def recluster_with_decisions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recluster customers. Steward decisions override LLM verdicts, which override match scores.

    A rejected pair can remain transitively linked through other records. Such pairs are counted
    per cluster in `refused_inside` and stored for review.
    """
    lake = Lake(spark, lake_dir)
    ids = _load_customer_ids(spark, data_dir)
    adjudicated = _load_adjudicated_pairs(spark, data_dir, ids)
    clusters = materialize(
        clustering.with_cluster_size(
            clustering.assign_clusters(ids, adjudicated.where("final_match"))
        )
    )
    rejected_pairs = adjudicated.where("refused").select(
        "pair_id", "id_left", "id_right"
    )
    conflicts = lake.publish(
        clustering.intra_cluster_pairs(rejected_pairs, clusters),
        "gold/customer_refused_inside",
    )
    conflict_counts = conflicts.groupBy("_cluster_id").agg(
        count("*").alias("refused_inside")
    )
    return join_lookup(clusters, conflict_counts, ["_cluster_id"]).fillna(
        0, ["refused_inside"]
    )


def split_wrong_merges(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split the clusters from `recluster_with_decisions` until none contains a rejected pair.

    Weak links are cut before strong ones, and approved ones last. The cut links are stored for
    audit, along with the clusters and their golden records.
    """
    lake = Lake(spark, lake_dir)
    records = load_standardized_customers(spark, data_dir)
    records = materialize(
        survivorship.select_survivorship_columns(records, customer.SURVIVORSHIP)
    )
    adjudicated = _load_adjudicated_pairs(spark, data_dir, records).where(
        col("final_match") | col("refused")
    )
    links = adjudicated.where("final_match")
    previous_clusters = materialize(
        clustering.assign_clusters(records.select("id"), links)
    )
    cluster_pairs = materialize(
        clustering.intra_cluster_pairs(adjudicated, previous_clusters)
    )
    clusters_to_split = materialize_measured(
        cluster_pairs.where("refused").select("_cluster_id").distinct()
    ).for_join
    members, pairs = (
        join_lookup(df, clusters_to_split, ["_cluster_id"], "semi")
        for df in (previous_clusters, cluster_pairs)
    )
    subclusters = split_clusters(members, pairs)
    assignments = (
        previous_clusters.toDF("id", "previous_cluster_id")
        .join(subclusters, "id", "left")
        .select(
            "id",
            "previous_cluster_id",
            isnotnull("_cluster_id").alias("was_split"),
            coalesce("_cluster_id", "previous_cluster_id").alias("_cluster_id"),
        )
    )
    clusters = lake.publish(
        clustering.with_cluster_size(assignments), "gold/customer_clusters"
    )
    links_with_clusters = join_pair_records(
        links, clusters.where("was_split").select("id", "_cluster_id")
    )
    lake.publish(
        links_with_clusters.where("_cluster_id_left != _cluster_id_right"),
        "audit/customer_cut_links",
    )
    stages.merge(lake, "customer", records.join(clusters, "id"), customer.SURVIVORSHIP)
    return clusters


def stable_golden_ids(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Map each customer and retired golden id to its active golden id after incremental runs."""
    return _registry_after_runs(
        Lake(spark, lake_dir), data_dir, cutoffs, rules=()
    ).crosswalk()


def golden_record_versions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Return each golden customer's version history across the runs of `stable_golden_ids`."""
    registry = _registry_after_runs(
        Lake(spark, lake_dir), data_dir, cutoffs, customer.SURVIVORSHIP
    )
    return registry.versions().select(
        "golden_id",
        "version",
        "from_run",
        "to_run",
        isnull("to_run").alias("is_current"),
        *customer.ATTRIBUTES,
        "_source_record_count",
    )


def _registry_after_runs(
    lake: Lake,
    data_dir: str,
    cutoffs: Sequence[datetime],
    rules: Sequence[SurvivorshipRule],
) -> GoldenRegistry:
    standardized_columns = customer.canonical_forms()
    raw = load(lake.spark, data_dir, "customer_raw")
    cluster_store = ClusterStore(
        lake,
        "customer",
        standardized_columns,
        POSTAL_AREA_BLOCKING,
        customer.MATCH_RULE,
    )
    registry = GoldenRegistry(cluster_store, rules)
    for run_number, batch in enumerate(
        split_by_cutoffs(raw, "landed_at", cutoffs), start=1
    ):
        registry.run(run_number, batch)
    return registry


def _load_adjudicated_pairs(
    spark: SparkSession, data_dir: str, ids: DataFrame
) -> DataFrame:
    """Load customer pairs with `final_match`, `refused` and `strength` (1 for approved pairs)."""
    pairs = clustering.filter_valid_links(
        scored_pairs(spark, data_dir, "customer"), ids
    )
    verdicts = judging.latest_verdicts(
        load_repartitioned(spark, data_dir, "llm_replies")
    )
    judged = judging.decide(pairs, verdicts)
    adjudicated = stewardship.apply_overrides(
        judged, load(spark, data_dir, "steward_decisions")
    )
    strength = when(col("approved"), 1.0).otherwise(col("match_probability"))
    output_columns = ("pair_id", "id_left", "id_right", "final_match", "refused")
    return materialize(adjudicated.select(*output_columns, strength.alias("strength")))


def _load_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, "customer_raw")
    return materialize(raw.where(is_not_blank("id")).select("id").distinct())
