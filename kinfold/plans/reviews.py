"""Persistence for human review: tasks, training labels and the audit log."""

from pyspark.sql import DataFrame

from kinfold.functions.text import as_condition
from kinfold.operators import stewardship
from kinfold.sources.lake import Lake

REVIEW_TASKS_TABLE = "gold/review_tasks"
TRAINING_LABELS_TABLE = "gold/training_labels"
AUDIT_LOG_TABLE = "audit/steward_decisions"
QUARANTINE_TABLE = "quarantine/steward_decisions"


def update_tasks(lake: Lake, pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Create a task for each new pair, apply the decisions, and store the resulting labels."""
    quarantine_invalid_decisions(lake, decisions)
    tasks = stewardship.create_pending_tasks(pairs)
    if lake.exists(REVIEW_TASKS_TABLE):
        existing = lake.read(REVIEW_TASKS_TABLE, tasks.schema)
        tasks = existing.unionByName(tasks.join(existing, "pair_id", "left_anti"))
    updated_tasks = lake.publish(
        stewardship.apply_decisions(tasks, decisions), REVIEW_TASKS_TABLE
    )
    store_labels(lake, stewardship.training_labels(updated_tasks))
    return updated_tasks


def store_labels(lake: Lake, labels: DataFrame) -> DataFrame:
    """Append labels that aren't stored yet. A new decision on the same pair adds another row."""
    return lake.append_new(
        labels,
        TRAINING_LABELS_TABLE,
        ["pair_id", "labeled_by", "labeled_at", "is_match"],
    )


def log_decisions(lake: Lake, decisions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Append valid decisions that aren't in the audit log yet, and return the full log."""
    quarantine_invalid_decisions(lake, decisions)
    return lake.append_new(
        stewardship.audit_entries(decisions, pairs), AUDIT_LOG_TABLE, ["audit_id"]
    )


def quarantine_invalid_decisions(lake: Lake, decisions: DataFrame) -> None:
    """Quarantine decisions with a missing or unknown action for follow-up, once per `audit_id`."""
    invalid = decisions.where(~as_condition(stewardship.has_valid_action()))
    lake.append_new(
        invalid.dropDuplicates(["audit_id"]), QUARANTINE_TABLE, ["audit_id"]
    )
