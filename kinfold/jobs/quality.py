"""Jobs that validate raw rows, quarantine invalid ones and report on data quality."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get_json_object,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import StructType

from kinfold.entities import customer, supplier
from kinfold.functions.dates import parse_date, parse_iso_date
from kinfold.functions.forms import EMAIL_PATTERN
from kinfold.functions.text import is_full_match
from kinfold.jobs.shared import NOW, load_standardized_customers
from kinfold.operators import quality
from kinfold.operators.messages import schema_drift
from kinfold.operators.monitoring import load_alerts
from kinfold.operators.placeholders import find_placeholders
from kinfold.operators.quality import Rule
from kinfold.operators.validation import with_first_failure
from kinfold.plans import stages
from kinfold.plans.dead_letters import DeadLetterTable, to_dead_letters
from kinfold.sources.inputs import load, load_repartitioned
from kinfold.sources.lake import Lake


def validate_customer_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return schema errors per raw customer row, writing valid rows and quarantining the rest."""
    raw_df = load_repartitioned(spark, data_dir, "customer_raw")
    expected_schema = StructType.fromDDL(customer.SCHEMA)
    valid_df, invalid_df = stages.validate(
        Lake(spark, lake_dir), "customer", raw_df, expected_schema
    )
    return valid_df.union(invalid_df).select(
        "row_no", "id", "_schema_valid", "_schema_errors"
    )


def quality_gate_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    now: datetime = NOW,
    rules: Sequence[Rule] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Score the quality of each raw customer row. Only error-free rows are promoted to silver."""
    raw_df = load_repartitioned(spark, data_dir, "customer_raw")
    rules = rules or customer.quality_rules(now)
    promoted_df, rejected_df = stages.apply_quality_gate(
        Lake(spark, lake_dir), "customer", raw_df, rules, min_score
    )
    return promoted_df.union(rejected_df).select(
        "row_no",
        "id",
        "_quality_score",
        "_quality_errors",
        "_quality_warnings",
        "_quality_passed",
    )


def quality_rule_report(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count the raw customer rows that pass and fail each quality gate rule."""
    return quality.rule_report(
        load(spark, data_dir, "customer_raw"), customer.quality_rules(now)
    )


def quality_batch_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Promote or quarantine each customer batch as a whole and return its failed expectations."""
    raw_df = load_repartitioned(spark, data_dir, "customer_raw")
    return stages.apply_batch_quality_gate(
        Lake(spark, lake_dir), "customer", raw_df, customer.batch_expectations()
    )


def validate_formats(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine customer rows with a malformed date or email; return each row's first failure."""
    checks = {
        "Invalid date format": isnotnull(parse_iso_date("created_date")),
        "Invalid email format": is_full_match("email", EMAIL_PATTERN),
    }
    is_valid = isnull("failure_reason")
    checked_df = with_first_failure(
        load_repartitioned(spark, data_dir, "customer_raw"), checks
    )
    _, quarantined_df = Lake(spark, lake_dir).publish_split(
        checked_df.withColumn("failed_at", when(~is_valid, current_timestamp())),
        is_valid,
        "bronze/customer_well_formed",
        "quarantine/customer_formats",
    )
    return quarantined_df.select(
        "row_no", "id", "created_date", "email", "failure_reason", "failed_at"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields, unexpected fields and type changes in supplier messages by source."""
    messages_df = load(spark, data_dir, "supplier_feed").dropDuplicates(["message_id"])
    return schema_drift(messages_df, supplier.MESSAGE_FIELDS)


def dead_letter_replay(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the dead letters for invalid customer rows after one replay that reparses dates.

    Rows that pass once the date is parsed in another format are added to the validated table.
    """
    lake = Lake(spark, lake_dir)
    phase = "schema_validation"
    validated_table = stages.get_stage_table(lake, "customer", "validate")
    raw_df = load_repartitioned(spark, data_dir, "customer_raw")
    expected_schema = StructType.fromDDL(customer.SCHEMA)
    _, invalid_df = stages.validate(lake, "customer", raw_df, expected_schema)
    dead_letters = DeadLetterTable(lake, "customer")
    dead_letters.send(
        to_dead_letters(
            invalid_df, "row_no", phase, col("_schema_errors"), raw_df.columns
        )
    )

    def reparse_date(df: DataFrame) -> DataFrame:
        iso_date = parse_date("created_date").cast("string")
        return df.withColumn("created_date", coalesce(iso_date, "created_date"))

    dead_letters.replay(
        phase, raw_df.schema, reparse_date, expected_schema, validated_table, "row_no"
    )
    return dead_letters.current().select(
        col("row_key").alias("row_no"),
        "record_id",
        "phase",
        "error_message",
        "record_data",
        parse_iso_date(get_json_object("repaired_data", "$.created_date")).alias(
            "repaired_date"
        ),
        "resolved",
        "retry_count",
    )


def placeholder_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and phones shared by many unrelated customers, which are unsafe to match on."""
    return find_placeholders(
        load_standardized_customers(spark, data_dir),
        customer.CONTACT_FIELDS,
        "full_name_std",
    )


def batch_alerts(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return alerts for customer loads with a low pass rate, long duration or sharp volume drop."""
    raw_df = load(spark, data_dir, "customer_raw")
    return load_alerts(quality.score_rows(raw_df, customer.quality_rules(now)))
