"""Jobs that remove exact duplicates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from kinfold.entities import customer
from kinfold.functions.numbers import sum_or_zero
from kinfold.functions.preferences import least
from kinfold.jobs.shared import NOW, load_standardized_customers
from kinfold.operators import dedup
from kinfold.operators.quality import score_rows
from kinfold.plans import stages
from kinfold.sources.inputs import business_columns, load
from kinfold.sources.lake import Lake, Metrics


def dedup_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Deduplicate customers and return the outcome for each record.

    Runs three passes, from strict to loose keys, keeping the highest-quality record per key.
    """
    lake = Lake(spark, lake_dir)
    rules = customer.quality_rules(now)
    scored = lake.publish(
        score_rows(load_standardized_customers(spark, data_dir), rules),
        "silver/customer_scored",
    )
    _, removals = stages.deduplicate(
        lake, "customer", scored, customer.DEDUP_KEYS, "best_quality"
    )
    return scored.select("id", "_quality_score").join(removals, "id", "left")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the first, last and most recent row for each raw (email, phone) key."""
    strategies = {
        f"{name}_row_no": dedup.keep_strategy(name)
        for name in ("first", "last", "most_recent")
    }
    raw = load(spark, data_dir, "customer_raw")
    return dedup.survivors_by_key(raw, ["email", "phone"], "row_no", strategies)


def dedup_identical_rows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate identical customer rows, keeping the first to land along with a copy count."""
    raw = load(spark, data_dir, "customer_raw")
    deduplicated = Lake(spark, lake_dir).publish(
        dedup.deduplicate_with_counts(
            raw, business_columns(raw), least("landed_at") + least("row_no")
        ),
        "silver/customer_distinct",
        Metrics("dedup", dedup.dedup_metrics(sum_or_zero("copies"), count("*"))),
    )
    output_columns = (
        "row_no id first_name last_name email phone updated_at landed_at copies"
    )
    return deduplicated.select(*output_columns.split())
