"""Jobs that serve golden records, version history and change events to downstream systems."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from kinfold.entities import customer
from kinfold.functions.text import is_not_blank
from kinfold.jobs.resolution import cluster_in_two_runs
from kinfold.jobs.shared import LAST_MONTH, NOW, build_customer_cluster_members
from kinfold.operators import distribution, history
from kinfold.operators.distribution import SearchRequest
from kinfold.operators.joins import labelled_union
from kinfold.operators.monitoring import service_level_report
from kinfold.operators.staging import materialize
from kinfold.operators.survivorship import golden_records
from kinfold.plans import stages
from kinfold.plans.exports import ExportSpec, export_view
from kinfold.plans.incremental import build_change_events
from kinfold.sources.inputs import load
from kinfold.sources.lake import Lake

EXPORTS = (
    ExportSpec("parquet", "parquet", partition_by=("address_country",)),
    ExportSpec("csv", "csv", partition_by=("address_country",)),
)
SEARCH_REQUESTS = (
    SearchRequest("by_name", "AR", limit=20, offset=20),
    SearchRequest("by_id", "CUST-0000000000", limit=20),
    SearchRequest("list", limit=100, offset=100),
)
TRACKED_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "postal_code",
    "status",
)
CHANGE_LOG_TABLE = "gold/customer_change_log"

_KEY_FIELD_RULES = [
    rule
    for rule in customer.SURVIVORSHIP
    if rule.attribute in customer.KEY_FIELDS.values()
]


def distribute_golden_records(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish golden customer records as a view, events and exports, then read the exports back."""
    lake = Lake(spark, lake_dir)
    golden_df = golden_records(
        build_customer_cluster_members(spark, data_dir), customer.SURVIVORSHIP
    )
    exported_dfs = export_view(
        lake, "customer", stages.distribute(lake, "customer", golden_df), EXPORTS
    )
    return labelled_union(exported_dfs, "export_format").select(
        "export_format", "customer_id", *customer.ATTRIBUTES
    )


def golden_change_events(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime = LAST_MONTH,
) -> DataFrame:
    """Log golden customer create, update, merge and split events for loads from `cutoff` onward."""
    lake = Lake(spark, lake_dir)
    before, after = cluster_in_two_runs(lake, data_dir, cutoff)
    changes_df = build_change_events(
        before, after, _KEY_FIELD_RULES, customer.KEY_FIELDS
    )
    return lake.append(changes_df, f"{CHANGE_LOG_TABLE}/_run_id={lake.run_id}")


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's version history, skipping updates that change no tracked field."""
    customers_df = load(spark, data_dir, "customer_raw").where(is_not_blank("id"))
    return history.versions(customers_df, "id", "updated_at", TRACKED_FIELDS, "row_no")


def customers_as_of(
    spark: SparkSession, data_dir: str, requests_df: DataFrame
) -> DataFrame:
    """As-of join each request (`id`, `as_of`) to the `entity_history` version valid at the time."""
    output_columns = ("version", "first_name", "last_name", "email", "phone", "status")
    versions_df = materialize(
        entity_history(spark, data_dir).select("id", "valid_from", *output_columns)
    )
    joined_df = history.join_as_of(
        requests_df, versions_df, "id", "as_of", "valid_from", output_columns
    )
    return joined_df.select(
        *requests_df.columns, isnotnull("version").alias("found"), *output_columns
    )


def entity_search(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[SearchRequest] = SEARCH_REQUESTS,
) -> DataFrame:
    """Return a ranked page of golden customers and the total hits per search or list request."""
    golden_df = golden_records(
        build_customer_cluster_members(spark, data_dir), _KEY_FIELD_RULES
    )
    output_columns = ("golden_id", "full_name_std", "email_std")
    pages_df = distribution.search(
        materialize(golden_df.select(*output_columns)), requests, "full_name_std"
    )
    return pages_df.select(
        "request_name",
        col("hit_position").cast("bigint"),
        *output_columns,
        "relevance",
        "total_hits",
    )


def sla_report(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Report whether golden customer records meet their freshness and completeness SLAs."""
    members_df = build_customer_cluster_members(spark, data_dir)
    golden_df = golden_records(members_df, _KEY_FIELD_RULES)
    return service_level_report(members_df, golden_df, customer.KEY_FIELDS, now)
