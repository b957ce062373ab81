"""Jobs for data steward review of uncertain match pairs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from kinfold.entities import customer
from kinfold.jobs.shared import (
    MID_YEAR,
    NOW,
    load_standardized_customers,
    labels,
    scored_pairs,
    split_at_cutoff,
)
from kinfold.operators import stewardship
from kinfold.operators.joins import join_lookup, join_pair_records, pair_columns
from kinfold.operators.judging import is_uncertain
from kinfold.operators.stewardship import PriorityBoost
from kinfold.plans import reviews
from kinfold.sources.inputs import load
from kinfold.sources.lake import Lake

PRIORITY_BOOSTS = (
    PriorityBoost("entity_type = 'supplier'", 0.1),
    PriorityBoost("entity_type = 'customer' AND annual_revenue > 1000000", 0.2),
)

_PAIR_KEY_COLUMNS = ("entity_type", "id_left", "id_right")


def review_queue(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    size: int = 500,
    boosts: Sequence[PriorityBoost] = PRIORITY_BOOSTS,
) -> DataFrame:
    """Publish a review queue of the highest-priority uncertain pairs.

    Boosts may reference the pair's columns and `annual_revenue`, the maximum of its two customers.
    """
    revenue_df = (
        load_standardized_customers(spark, data_dir)
        .select("id", "annual_revenue")
        .dropna()
    )
    uncertain_df = _load_uncertain_pairs(spark, data_dir)
    candidates_df = join_pair_records(uncertain_df, revenue_df, "left").select(
        *uncertain_df.columns,
        greatest(*pair_columns("annual_revenue")).alias("annual_revenue"),
    )
    queue_df = stewardship.review_queue(candidates_df, boosts, size)
    return (
        Lake(spark, lake_dir)
        .publish(queue_df, "gold/review_queue")
        .select(
            "pair_id",
            "queue_position",
            *_PAIR_KEY_COLUMNS,
            "match_probability",
            "_review_priority",
            "_review_status",
        )
    )


def review_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differing fields of each uncertain customer pair for side-by-side review."""
    pairs_df = _load_uncertain_pairs(spark, data_dir, "customer")
    return stewardship.field_differences(
        pairs_df, load_standardized_customers(spark, data_dir), customer.DISPLAY_FIELDS
    )


def review_backlog_priority(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Prioritize undecided customer tasks by uncertainty, field conflicts and time in queue."""
    decided_df = (
        _load_steward_decisions(spark, data_dir)
        .where(stewardship.has_valid_action())
        .select("pair_id")
    )
    backlog_df = join_lookup(
        _load_uncertain_pairs(spark, data_dir, "customer"),
        decided_df.distinct(),
        ["pair_id"],
        "left_anti",
    )
    scored_df = stewardship.backlog_priority(
        backlog_df,
        load_standardized_customers(spark, data_dir),
        customer.DISPLAY_FIELDS,
        now,
    )
    return scored_df.select(
        "pair_id", "match_probability", "conflict_count", "hours_in_queue", "priority"
    )


def review_apply_decisions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid steward decisions and return all tasks with their resulting labels."""
    lake = Lake(spark, lake_dir)
    tasks_df = reviews.update_tasks(
        lake,
        _load_uncertain_pairs(spark, data_dir),
        _load_steward_decisions(spark, data_dir),
    )
    return tasks_df.drop("match_probability", "scored_at")


def review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed tasks, pending tasks and each review action per entity type."""
    tasks_df = stewardship.create_pending_tasks(_load_uncertain_pairs(spark, data_dir))
    updated_tasks_df = stewardship.apply_decisions(
        tasks_df, _load_steward_decisions(spark, data_dir)
    )
    return stewardship.review_progress(updated_tasks_df, "entity_type")


def review_audit_log(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime = MID_YEAR,
) -> DataFrame:
    """Write valid decisions to the append-only audit log: those before `cutoff`, then the rest."""
    lake = Lake(spark, lake_dir)
    decisions_df = _load_steward_decisions(spark, data_dir)
    pairs_df = scored_pairs(spark, data_dir)
    before_cutoff_df, _ = split_at_cutoff(decisions_df, "decided_at", cutoff)
    reviews.log_decisions(lake, before_cutoff_df, pairs_df)
    return reviews.log_decisions(lake, decisions_df, pairs_df)


def review_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy-weighted consensus for each pair decided by multiple stewards."""
    return stewardship.consensus(
        _load_steward_decisions(spark, data_dir), labels(spark, data_dir)
    )


def review_retrain_check(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """For each day of the past year, check whether its week had enough new labels to retrain."""
    start_date = (now - timedelta(days=364)).date()
    return stewardship.retrain_checks(
        _load_steward_decisions(spark, data_dir), start_date, now.date()
    )


def review_override_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fields that cause the most splits, to identify survivorship rules to revise."""
    return stewardship.override_patterns(_load_steward_decisions(spark, data_dir))


def _load_uncertain_pairs(
    spark: SparkSession, data_dir: str, entity_type: str | None = None
) -> DataFrame:
    return scored_pairs(spark, data_dir, entity_type).where(is_uncertain())


def _load_steward_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "steward_decisions")
