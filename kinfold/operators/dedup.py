"""Exact deduplication. Survivors are selected by aggregation, so groups can be of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    md5,
    min_by,
    sha2,
    struct,
    when,
    xxhash64,
)

from kinfold.functions.numbers import percent
from kinfold.functions.preferences import (
    SortOrder,
    as_sort_key,
    preferred_value,
    prefer_highest,
    prefer_latest,
    least,
)
from kinfold.functions.text import ColumnOrName, as_column, null_to_empty
from kinfold.operators.joins import join_lookup
from kinfold.operators.sifting import find_duplicate_candidates
from kinfold.operators.staging import MeasuredFrame, materialize, materialize_measured


@dataclass(frozen=True)
class DedupKey:
    """A key that defines duplicates by null-safe equality on `columns` and `also_equal`.

    Records that are null in all of `columns` are excluded from deduplication.
    """

    columns: Sequence[str]
    also_equal: Sequence[str] = ()

    def value(self) -> Column:
        """Return the record's key as a struct, or null if all of `columns` are null."""
        has_key = reduce(or_, map(isnotnull, self.columns))
        return when(has_key, struct(*self.columns, *self.also_equal))


def keep_strategy(name: str, arrival_col: str = "landed_at") -> SortOrder:
    """Return the sort order that selects which duplicate to keep. Ties go to the smallest id."""
    strategies = {
        "first": lambda: least(arrival_col),
        "last": lambda: prefer_latest(arrival_col),
        "most_recent": lambda: prefer_latest("updated_at"),
        "best_quality": lambda: prefer_highest("_quality_score"),
        "least_id": list,
    }
    if name not in strategies:
        raise ValueError(
            f"unknown keep strategy {name!r}; choose from {sorted(strategies)}"
        )
    return strategies[name]() + least("id")


def fingerprint(columns: Sequence[ColumnOrName], sha256: bool = False) -> Column:
    """Return a hex digest of the values joined by "|", treating null as an empty string.

    For display and export only. Grouping uses the raw values, so an embedded "|" can't merge groups.
    """
    joined = concat_ws(
        "|", *(null_to_empty(as_column(c).cast("string")) for c in columns)
    )
    return sha2(joined, 256) if sha256 else md5(joined)


def find_duplicates(
    records: DataFrame, passes: Sequence[DedupKey], keep_order: SortOrder
) -> MeasuredFrame:
    """Materialize the duplicates to remove: `id`, `removed_in_pass` and that pass's `kept_id`.

    Ids must be unique. Each pass sees only the survivors of the previous one, and groups are not
    merged transitively across passes. Only hashes and the ids and keys of candidate duplicates are
    shuffled.
    """
    empty_df = records.where(lit(False)).select("id", lit(0), "id")
    removed = MeasuredFrame(
        empty_df.toDF("id", "removed_in_pass", "kept_id"), count=0, size=0
    )
    for pass_number, key in enumerate(passes, start=1):
        keyed = records.select(
            "id", as_sort_key(keep_order).alias("rank"), key.value().alias("key")
        )
        candidates = find_duplicate_candidates(keyed.dropna(subset="key"), "key")
        remaining = materialize(
            join_lookup(candidates, removed.for_join.select("id"), ["id"], "left_anti")
        )
        survivors = materialize_measured(
            remaining.groupBy(xxhash64("key"), "key")
            .agg(min_by("id", "rank").alias("kept_id"), count("*").alias("size"))
            .where(col("size") > 1)
            .select("key", "kept_id")
        )
        duplicates = join_lookup(remaining, survivors.for_join, ["key"], "inner").where(
            "id != kept_id"
        )
        removed = materialize_measured(
            removed.rows.union(duplicates.select("id", lit(pass_number), "kept_id"))
        )
    return removed


def survivors_by_key(
    df: DataFrame,
    columns: Sequence[str],
    row_key: str,
    strategies: Mapping[str, SortOrder],
) -> DataFrame:
    """Group by the string `columns` and return the `row_key` that each strategy keeps per group.

    Null is treated as an empty string. A row that is empty in all `columns` forms its own group.
    """
    group_keys = [null_to_empty(name).alias(name) for name in columns]
    singleton_key = when(concat_ws("", *columns) == "", col(row_key)).alias("_alone")
    groups = df.groupBy(*group_keys, singleton_key).agg(
        *(
            preferred_value(row_key, keep_order + least(row_key)).alias(name)
            for name, keep_order in strategies.items()
        ),
        count("*").alias("row_count"),
    )
    return groups.select(
        *strategies, fingerprint(columns).alias("_dedup_key"), "row_count"
    )


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], keep_order: SortOrder
) -> DataFrame:
    """Deduplicate on `columns`, keeping the preferred row and adding the group size as `copies`."""
    non_key_cols = [name for name in df.columns if name not in columns]
    survivor_aggs = (
        [preferred_value(struct(*non_key_cols), keep_order).alias("_kept")]
        if non_key_cols
        else []
    )
    groups = df.groupBy(xxhash64(*columns), *columns).agg(
        count("*").alias("_copies"), *survivor_aggs
    )
    return groups.select(
        *(
            name if name in columns else f"_kept.{name}"
            for name in df.columns
            if name != "copies"
        ),
        col("_copies").alias("copies"),
    )


def dedup_metrics(count_before: Column, count_after: Column) -> dict[str, Column]:
    """Build the standard deduplication metrics from the before and after row count aggregates."""
    return {
        "records_before": count_before,
        "records_after": count_after,
        "records_removed": count_before - count_after,
        "dedup_rate_pct": percent(count_before - count_after, count_before),
    }
