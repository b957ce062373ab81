"""Sort orders for selecting the top-ranked row of a group in an aggregation.

A sort order is a list of expressions compared in ascending order with nulls last. Concatenate
lists to add tie-breakers. Using an aggregate instead of a window function allows map-side partial
aggregation, so groups can be arbitrarily large.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    isnull,
    lit,
    min_by,
    negative,
    struct,
    unix_micros,
    when,
)

from kinfold.functions.text import ColumnOrName, as_column

SortOrder = list[Column]


def least(value: ColumnOrName) -> SortOrder:
    """Sort the smallest value or earliest timestamp first."""
    return [isnull(value), as_column(value)]


def prefer_highest(value: ColumnOrName) -> SortOrder:
    """Sort the highest numeric value first."""
    return [isnull(value), negative(value)]


def prefer_latest(timestamp: ColumnOrName) -> SortOrder:
    """Sort the latest timestamp first."""
    return prefer_highest(unix_micros(timestamp))


def prefer_by_ranking(value: ColumnOrName, ranking: Sequence[str]) -> SortOrder:
    """Sort values by their position in `ranking`; unlisted values tie for last."""
    position = array_position(
        lit(list(ranking)).cast("array<string>"), as_column(value)
    )
    return [when(position > 0, position).otherwise(len(ranking) + 1)]


def as_sort_key(sort_order: SortOrder) -> Column:
    """Combine the expressions of a sort order into a single sortable struct."""
    return struct(*(expr.alias(f"term{i}") for i, expr in enumerate(sort_order)))


def preferred_value(value: ColumnOrName, sort_order: SortOrder) -> Column:
    """Return an aggregate that selects `value` from the group's first row by `sort_order`."""
    return min_by(value, as_sort_key(sort_order))
