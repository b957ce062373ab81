"""Data stewardship: build manual review queues, then apply and report on steward decisions.

Decisions have `audit_id`, `pair_id`, `steward_id`, `action` and `decided_at`. Rows with the same
`audit_id` are duplicates and are counted once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    equal_null,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from kinfold.functions.dates import hours_between, seconds_between
from kinfold.functions.numbers import round_score, pair_count, percent, sum_or_zero
from kinfold.functions.similarity import field_similarity
from kinfold.functions.text import as_condition
from kinfold.operators.joins import join_lookup, join_pair_records, pair_columns
from kinfold.operators.ranking import latest_per_key, top_rows, with_row_number
from kinfold.operators.staging import materialize

# Valid steward actions, mapped to their training labels.
ACTION_LABELS = {"approve": 1, "reject": 0, "flag": None, "split": 0}

# Backlog priority weights for impact, uncertainty, conflict count and wait time, followed by the
# caps at which the last two terms saturate.
BACKLOG_WEIGHTS = (0.3, 0.3, 0.2, 0.2)
CONFLICT_COUNT_CAP = 10
WAIT_HOURS_CAP = 72

DEFAULT_STEWARD_WEIGHT = 0.5

_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class PriorityBoost:
    """Extra priority for the pairs that meet a condition, given as a column or a SQL predicate."""

    condition: Column | str
    amount: float = 0.1


def has_valid_action() -> Column:
    """Check whether `action` exactly matches a key of `ACTION_LABELS`; null if `action` is null."""
    return col("action").isin(*ACTION_LABELS)


def action_to_label(action_column: str) -> Column:
    """Map an action column to its training label, or null if the action has none."""
    labels = (
        (name, label) for name, label in ACTION_LABELS.items() if label is not None
    )
    return coalesce(
        *(when(col(action_column) == name, label) for name, label in labels)
    )


def uncertainty() -> Column:
    """Return 1 for a `match_probability` of 0.5, decreasing linearly to 0 at either extreme."""
    return 1 - 2 * F.abs(col("match_probability") - 0.5)


def create_pending_tasks(pairs: DataFrame) -> DataFrame:
    """Convert pairs to pending review tasks with null decision columns."""
    column_types = {
        "_review_action": "string",
        "_reviewed_by": "string",
        "_reviewed_at": "timestamp",
        "_review_notes": "string",
    }
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in column_types.items()
    }
    return pairs.withColumns({"_review_status": lit("pending"), **null_columns})


def review_queue(
    pairs: DataFrame, boosts: Sequence[PriorityBoost] = (), limit: int | None = None
) -> DataFrame:
    """Build a queue of pending tasks ranked by priority, keeping only the top `limit` if given."""
    priority = uncertainty()
    for boost in boosts:
        priority += when(as_condition(boost.condition), boost.amount).otherwise(0.0)
    prioritized = pairs.withColumn("_review_priority", round_score(priority))
    order = [desc("_review_priority"), "pair_id"]
    if limit is None:
        return create_pending_tasks(
            with_row_number(prioritized, order, "queue_position")
        )
    return create_pending_tasks(top_rows(prioritized, order, limit, "queue_position"))


def field_differences(
    pairs: DataFrame, records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per pair and differing field, with both values and their similarity."""

    def build_comparison(name: str) -> Column:
        left, right = (value.cast("string") for value in pair_columns(name))
        return struct(
            lit(name).alias("field_name"),
            left.alias("value_left"),
            right.alias("value_right"),
        )

    left, right = pair_columns("value")
    return (
        join_pair_records(pairs, records.select("id", *fields))
        .select("pair_id", inline(array(*map(build_comparison, fields))))
        .where(~left.eqNullSafe(right))
        .withColumn("similarity", field_similarity(left, right))
    )


def backlog_priority(
    pairs: DataFrame,
    records: DataFrame,
    fields: Sequence[str],
    now: datetime,
    impact: Column | float = 1.0,
) -> DataFrame:
    """Add `conflict_count`, `hours_in_queue` since `scored_at`, and a weighted `priority`."""
    conflict_count = sum(
        (~equal_null(*pair_columns(name))).cast("int") for name in fields
    )
    wait_hours = greatest(hours_between("scored_at", lit(now)), lit(0.0))
    pair_metrics = join_pair_records(pairs, records.select("id", *fields)).select(
        *pairs.columns,
        conflict_count.alias("conflict_count"),
        wait_hours.alias("hours_in_queue"),
    )
    terms = (
        lit(impact),
        uncertainty(),
        least(col("conflict_count") / CONFLICT_COUNT_CAP, lit(1.0)),
        least(col("hours_in_queue") / WAIT_HOURS_CAP, lit(1.0)),
    )
    return pair_metrics.withColumn(
        "priority", sum(w * t for w, t in zip(BACKLOG_WEIGHTS, terms))
    )


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest valid decision for each pair."""
    valid_decisions = decisions.where(has_valid_action())
    return latest_per_key(valid_decisions, ["pair_id"], ["decided_at", "audit_id"])


def apply_overrides(pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Override `final_match` with steward decisions, and add `approved` and `refused` flags."""
    overrides = get_latest_decisions(decisions).select(
        "pair_id", (action_to_label("action") == 1).alias("_approved")
    )
    updates = {
        "final_match": coalesce("_approved", "final_match"),
        "approved": as_condition(col("_approved")),
        "refused": as_condition(~col("_approved")),
    }
    return (
        join_lookup(pairs, overrides, ["pair_id"])
        .withColumns(updates)
        .drop("_approved")
    )


def apply_decisions(tasks: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update review tasks with their latest decisions and add the `is_match` label.

    A task keeps its state if there is no decision for it, or if it already holds a newer one.
    """
    latest_decisions = get_latest_decisions(decisions).select(
        "pair_id", "action", "steward_id", "decided_at", "notes"
    )
    should_update = col("decided_at") >= coalesce("_reviewed_at", "decided_at")
    updates = {
        "_review_status": lit("reviewed"),
        "_review_action": col("action"),
        "_reviewed_by": col("steward_id"),
        "_reviewed_at": col("decided_at"),
        "_review_notes": col("notes"),
    }
    return (
        join_lookup(tasks, latest_decisions, ["pair_id"])
        .withColumns(
            {
                c: when(should_update, value).otherwise(col(c))
                for c, value in updates.items()
            }
        )
        .select(*tasks.columns)
        .withColumn("is_match", action_to_label("_review_action"))
    )


def training_labels(tasks: DataFrame) -> DataFrame:
    """Extract training labels from reviewed tasks, with the steward and review timestamp."""
    return tasks.where(isnotnull("is_match")).select(
        "pair_id",
        "id_left",
        "id_right",
        "is_match",
        col("_reviewed_by").alias("labeled_by"),
        col("_reviewed_at").alias("labeled_at"),
    )


def review_progress(tasks: DataFrame, group_column: str) -> DataFrame:
    """Summarize reviewed and pending tasks, completion rate and final action counts per group."""
    total = count("*")
    reviewed = count_if(col("_review_status") == "reviewed")
    return tasks.groupBy(group_column).agg(
        total.alias("total_review_tasks"),
        reviewed.alias("reviewed_tasks"),
        (total - reviewed).alias("pending_tasks"),
        percent(reviewed, total).alias("completion_rate_pct"),
        *(
            count_if(col("_review_action") == a).alias(f"action_{a}")
            for a in ACTION_LABELS
        ),
    )


def audit_entries(decisions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return deduplicated valid decisions with their pair, score and time to decision.

    Superseded decisions are included.
    """
    valid_decisions = decisions.where(has_valid_action()).dropDuplicates(["audit_id"])
    scores = pairs.select("pair_id", "id_left", "id_right", "match_probability")
    return join_lookup(valid_decisions, scores, ["pair_id"]).select(
        "audit_id",
        "pair_id",
        "id_left",
        "id_right",
        "steward_id",
        "action",
        "notes",
        "decided_at",
        "match_probability",
        floor(seconds_between("assigned_at", "decided_at")).alias(
            "time_to_decision_seconds"
        ),
    )


def consensus(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Resolve pairs reviewed by multiple stewards using an accuracy-weighted vote.

    A steward's weight is the fraction of their votes on labelled pairs that agree with the label.
    """
    votes = _latest_votes(decisions)
    vote = col("vote")
    accuracy = (
        join_lookup(votes, labels.select("pair_id", "is_match"), ["pair_id"], "inner")
        .groupBy("steward_id")
        .agg(avg((vote == col("is_match")).cast("int")).alias("accuracy"))
    )
    weight = coalesce("accuracy", lit(DEFAULT_STEWARD_WEIGHT))
    agreeing_vote_pairs = pair_count(count_if(vote == 1)) + pair_count(
        count_if(vote == 0)
    )
    vote_totals = (
        join_lookup(votes, accuracy, ["steward_id"])
        .groupBy("pair_id")
        .agg(
            count("*").alias("steward_count"),
            try_divide(agreeing_vote_pairs, pair_count(count("*"))).alias("agreement"),
            F.sum(weight * vote).alias("weight_for"),
            F.sum(weight * (1 - vote)).alias("weight_against"),
        )
    )
    margin = round_score("weight_for") - round_score("weight_against")
    outcome = when(margin > 0, "match").when(margin < 0, "no_match").otherwise("tie")
    return vote_totals.where(col("steward_count") > 1).withColumn("consensus", outcome)


def scorecard(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each steward's vote count, mean decision time, accuracy and peer agreement."""
    votes = _latest_votes(decisions)
    vote = col("vote")
    vote_totals = votes.groupBy("pair_id").agg(
        count("*").alias("voters"), F.sum(vote).alias("ayes")
    )
    agreeing_votes = when(vote == 1, col("ayes")).otherwise(col("voters") - col("ayes"))
    return (
        join_lookup(votes, vote_totals.join(labels, "pair_id", "left"), ["pair_id"])
        .groupBy("steward_id")
        .agg(
            count("*").alias("votes"),
            avg("seconds").alias("mean_seconds_to_decide"),
            count("is_match").alias("labelled_votes"),
            avg((vote == col("is_match")).cast("int")).alias("accuracy"),
            try_divide(F.sum(agreeing_votes - 1), F.sum(col("voters") - 1)).alias(
                "peer_agreement"
            ),
        )
    )


def retrain_checks(
    decisions: DataFrame,
    start_date: date,
    end_date: date,
    window_days: int = 7,
    min_labels: int = 500,
) -> DataFrame:
    """Check whether each date in the inclusive range has enough new labels to retrain.

    Counts approvals and rejections in the `window_days` days ending at 00:00 UTC on that date.
    """
    labels = decisions.where(col("action").isin("approve", "reject"))
    micros = unix_micros("decided_at")
    next_midnight = (micros + pmod(-micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    daily_counts = (
        labels.select("audit_id", F.round(next_midnight).cast("bigint").alias("day"))
        .distinct()
        .groupBy("day")
        .count()
        .withColumn("day", explode(sequence("day", col("day") + window_days - 1)))
    )
    start_day, end_day = (
        (day - date(1970, 1, 1)).days for day in (start_date, end_date)
    )
    calendar = decisions.sparkSession.range(
        start_day, end_day + 1, numPartitions=1
    ).toDF("day")
    return (
        daily_counts.where(col("day").between(start_day, end_day))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(date_from_unix_date(col("day").cast("int")).alias("check_date"))
        .agg(sum_or_zero("count").alias("new_labels"))
        .withColumn("should_retrain", col("new_labels") >= min_labels)
    )


def override_patterns(decisions: DataFrame) -> DataFrame:
    """Rank fields by how often they cause stewards to split an entity."""
    splits = decisions.where(col("action") == "split")
    counts = splits.groupBy("field_name").agg(
        count_distinct("audit_id").alias("override_count")
    )
    order = [desc("override_count"), asc_nulls_last("field_name")]
    return with_row_number(counts, order, "override_rank").select(
        col("override_rank").cast("int"), "field_name", "override_count"
    )


def _latest_votes(decisions: DataFrame) -> DataFrame:
    """Materialize each steward's latest vote per pair (1 match, 0 non-match) and its duration."""
    votes = decisions.withColumn("vote", action_to_label("action")).where(
        isnotnull("vote")
    )
    latest_votes = latest_per_key(
        votes, ["pair_id", "steward_id"], ["decided_at", "audit_id"]
    )
    seconds = seconds_between("assigned_at", "decided_at").alias("seconds")
    return materialize(latest_votes.select("pair_id", "steward_id", "vote", seconds))
