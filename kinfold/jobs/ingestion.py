"""Jobs that ingest source data and maintain the resulting tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinfold.entities import supplier
from kinfold.functions.dates import utc_midnight
from kinfold.functions.text import is_not_blank
from kinfold.jobs.shared import MID_YEAR, split_at_cutoff
from kinfold.operators.history import snapshots
from kinfold.operators.sampling import DEFAULT_SEED, sample_rows
from kinfold.operators.standardization import get_latest_records
from kinfold.plans.feeds import accept_messages
from kinfold.plans.upkeep import merge_into
from kinfold.sources.bronze import append_bronze
from kinfold.sources.inputs import load
from kinfold.sources.lake import Lake

# Timestamp of each customer table version, indexed from version 0.
VERSION_TIMES = (
    utc_midnight(2025, 4, 1),
    utc_midnight(2025, 7, 1),
    utc_midnight(2025, 10, 1),
    utc_midnight(2026, 1, 1),
)

IS_CLOSED = "status = 'closed'"


def ingest_supplier_json(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest supplier messages into bronze, quarantining any that are not a single JSON object."""
    lake = Lake(spark, lake_dir)
    feed = load(spark, data_dir, "supplier_feed")
    records = accept_messages(lake, "supplier", feed, supplier.MESSAGE_FIELDS)
    return append_bronze(lake, records, "bronze/supplier", key="message_id")


def merge_customer_changes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime = MID_YEAR,
) -> DataFrame:
    """Build the customer table as of `cutoff`, then merge in all later changes.

    Changes are upserted by id, except that closing an account deletes its existing row.
    """
    lake = Lake(spark, lake_dir)
    table = "silver/customer_current"
    initial_load, changes = split_at_cutoff(
        load(spark, data_dir, "customer_raw"), "landed_at", cutoff
    )
    lake.publish(get_latest_records(initial_load), table)
    merged = merge_into(
        lake, table, get_latest_records(changes), ["id"], delete_when=IS_CLOSED
    )
    output_columns = (
        "row_no first_name last_name email phone address postal_code status updated_at"
    )
    return merged.select("id", *output_columns.split(), "merge_action")


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_points: Sequence[int | datetime] = (0, 1, 2, 3),
) -> DataFrame:
    """Reconstruct customer table snapshots as of the given version numbers or timestamps.

    Each raw row is treated as a write at `landed_at`, and closing an account deletes its row.
    """
    changes = load(spark, data_dir, "customer_raw").where(is_not_blank("id"))
    cutoffs = [
        (None, p) if isinstance(p, datetime) else (p, VERSION_TIMES[p])
        for p in as_of_points
    ]
    return snapshots(
        changes, "id", ["landed_at", "row_no"], expr(IS_CLOSED), cutoffs
    ).select(
        "version",
        "id",
        "as_of",
        "row_no",
        "first_name",
        "last_name",
        "email",
        "phone",
        "status",
    )


def sample_on_load(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of raw customer rows, independent of file layout."""
    sample = sample_rows(
        load(spark, data_dir, "customer_raw"), ["row_no"], fraction, seed
    )
    return sample.select(
        "row_no", "id", "first_name", "last_name", "email", "source_system"
    )
