"""Temporal tables: versioning, snapshots and point-in-time lookups. Intervals are half-open."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from kinfold.functions.text import as_condition
from kinfold.operators.joins import join_lookup
from kinfold.operators.ranking import Ordered, latest_per_key

BusinessKey = str | Sequence[str]


def versions(
    df: DataFrame,
    key: str,
    time_column: str,
    tracked_columns: Sequence[str],
    row_key: str,
) -> DataFrame:
    """Collapse each key's runs of equal `tracked_columns` into `version`, `valid_from`, `valid_to`.

    Rows are ordered by `time_column`. On a tie, the row with the highest `row_key` is kept.
    """
    dated_df = df.where(isnotnull(time_column)).select(
        key, time_column, row_key, *tracked_columns
    )
    states = latest_per_key(dated_df, [key, time_column], [row_key]).select(
        key,
        col(time_column).alias("valid_from"),
        struct(*tracked_columns).alias("state"),
    )
    state_changes = (
        Ordered.of(states, [key], ["valid_from"])
        .running("before", "max", struct("valid_from", "state"), inclusive=False)
        .where(~col("state").eqNullSafe(col("before.state")))
        .stored("before")
    )
    versioned = state_changes.running("version", "sum", lit(1)).running(
        "valid_to", "min", col("valid_from"), inclusive=False, backward=True
    )
    return versioned.rows.select(key, "version", "valid_from", "valid_to", "state.*")


def type2_dimension(
    updates: DataFrame, key: BusinessKey, precedence: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension, with rows valid from `effective_date` until the key's next one.

    Updates with the same key and date are deduplicated, keeping the highest `precedence` values.
    Composite keys use null-safe equality. Updates with an all-null key or a null date are ignored.
    """
    key_columns = _key_columns(key)
    valid_df = updates.dropna("all", subset=key_columns).where(
        isnotnull("effective_date")
    )
    deduplicated_df = latest_per_key(
        valid_df, [*key_columns, "effective_date"], precedence
    )
    with_end_date = Ordered.of(
        deduplicated_df, key_columns, ["effective_date"]
    ).running("end_date", "min", col("effective_date"), inclusive=False, backward=True)
    return with_end_date.rows.withColumn("is_current", isnull("end_date"))


def merge_type2(
    dimension: DataFrame,
    updates: DataFrame,
    key: BusinessKey,
    precedence: Sequence[str],
) -> DataFrame:
    """Merge new, late-arriving and corrected rows into a dimension, rebuilding only their keys."""
    key_struct = struct(*_key_columns(key)).alias("_key")
    keyed_df = dimension.select("*", key_struct)
    affected_keys = updates.select(key_struct).distinct()
    affected_df = join_lookup(keyed_df, affected_keys, ["_key"], "left_semi").select(
        *updates.columns
    )
    rebuilt_df = type2_dimension(affected_df.union(updates), key, precedence)
    return (
        join_lookup(keyed_df, affected_keys, ["_key"], "left_anti")
        .drop("_key")
        .unionByName(rebuilt_df)
    )


def join_as_of(
    requests: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    valid_from: str,
    columns: Sequence[str],
    valid_to: str | None = None,
) -> DataFrame:
    """Add `columns` to each request from its key's version as of `time_column`, or nulls if none.

    A version is valid until its `valid_to`, if any, or until the key's next version starts. A range
    join would compare every request for a key with every version. To avoid that, both are unioned
    and sorted by time, and each request takes the latest version that started at or before it.
    """
    end_time = (
        col(valid_to)
        if valid_to
        else lit(None).cast(history.schema[valid_from].dataType)
    )
    version = struct(col(valid_from).alias("_from"), end_time.alias("_to"), *columns)
    version_events = history.where(isnotnull(key) & isnotnull(valid_from)).select(
        key, col(valid_from).alias("_at"), version.alias("_version")
    )
    # Versions have a null `_request`, which sorts first, so a request on a boundary gets the newer one.
    request_events = requests.withColumns(
        {"_at": col(time_column), "_request": xxhash64(*requests.columns)}
    )
    timeline = Ordered.of(
        request_events.unionByName(version_events, True), [key], ["_at", "_request"]
    )
    forward_filled_df = timeline.running("_found", "max", col("_version")).rows
    is_valid = isnull("_found._to") | (col("_found._to") > col("_at"))
    return forward_filled_df.where(isnotnull("_request")).select(
        *requests.columns, *(when(is_valid, col("_found")[c]).alias(c) for c in columns)
    )


def snapshots(
    change_log: DataFrame,
    key: str,
    order_by: Sequence[str],
    is_delete: Column,
    cutoffs: Sequence[tuple[int | None, datetime]],
) -> DataFrame:
    """Reconstruct point-in-time snapshots of a table from its change log in a single scan.

    Each cutoff is an optional `version` and an `as_of` time. `order_by` must start with the change
    timestamp. A snapshot holds each key's latest change up to the cutoff, unless it is a delete.
    """
    cutoff_structs = (
        struct(lit(version).cast("int").alias("version"), lit(as_of).alias("as_of"))
        for version, as_of in cutoffs
    )
    visible_changes = change_log.select("*", inline(array(*cutoff_structs))).where(
        col(order_by[0]) <= col("as_of")
    )
    return latest_per_key(visible_changes, [key, "version", "as_of"], order_by).where(
        ~as_condition(is_delete)
    )


def _key_columns(key: BusinessKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
