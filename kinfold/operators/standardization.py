"""Deduplicate raw records by id and convert their fields to canonical form."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
)

from kinfold.functions.text import is_not_blank
from kinfold.operators.ranking import latest_per_key


@dataclass(frozen=True)
class Conversion:
    """A field before and after standardization, with an `is_canonical(value, after)` predicate."""

    before: Column
    after: Column
    is_canonical: Callable[[Column, Column], Column]


def get_latest_records(raw_records: DataFrame, row_key: str = "row_no") -> DataFrame:
    """Return the latest row per non-blank id by `updated_at`, breaking ties by highest row key."""
    return latest_per_key(
        raw_records.where(is_not_blank("id")), ["id"], ["updated_at", row_key]
    )


def with_canonical_columns(
    df: DataFrame, canonical_columns: Mapping[str, Column]
) -> DataFrame:
    """Add canonical columns, preserving any overwritten column as `<name>_raw`."""
    raw_columns = {
        f"{name}_raw": df[name] for name in df.columns if name in canonical_columns
    }
    return df.withColumns({**raw_columns, **canonical_columns})


def standardize(
    raw_records: DataFrame,
    canonical_columns: Mapping[str, Column],
    row_key: str = "row_no",
) -> DataFrame:
    """Return the latest record for each id, with canonical columns alongside the originals."""
    return with_canonical_columns(
        get_latest_records(raw_records, row_key), canonical_columns
    )


def compliance_report(
    df: DataFrame, group_column: str, conversions: Mapping[str, Conversion]
) -> DataFrame:
    """Report compliance before and after conversion, and nulls introduced, per group and field."""
    converted = df.select(
        group_column,
        *(c.before.alias(f"{name}_before") for name, c in conversions.items()),
        *(c.after.alias(f"{name}_after") for name, c in conversions.items()),
    )

    def summarize_field(name: str, conversion: Conversion) -> Column:
        before = col(f"{name}_before")
        after = col(f"{name}_after")

        def compliance_rate(value: Column) -> Column:
            return try_divide(
                count_if(conversion.is_canonical(value, after)), count(before)
            )

        return struct(
            lit(name).alias("field_name"),
            count(before).alias("value_count"),
            compliance_rate(before).alias("share_before"),
            compliance_rate(after).alias("share_after"),
            count_if(isnotnull(before) & isnull(after)).alias("nulls_introduced"),
        )

    summaries = array(
        *(summarize_field(*entry) for entry in conversions.items())
    ).alias("fields")
    return (
        converted.groupBy(group_column)
        .agg(summaries)
        .select(group_column, inline("fields"))
    )
