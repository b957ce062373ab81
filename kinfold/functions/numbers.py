"""Counts, ratios and rounding, safe on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, shiftright, try_divide

from kinfold.functions.text import ColumnOrName, as_column

SCORE_DECIMALS = 6


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the group sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def mean(value: ColumnOrName) -> Column:
    """Return the group mean, or 0 if there are no non-null values."""
    return coalesce(avg(value), lit(0.0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the `safe_divide` ratio as a percentage, rounded half up to two decimal places."""
    return F.round(safe_divide(as_column(numerator) * 100.0, denominator), 2)


def pair_count(size: ColumnOrName) -> Column:
    """Return the exact number of unordered pairs among `size` items."""
    count = as_column(size)
    return shiftright(count, 1) * (count - 1 + count % 2)


def round_score(score: ColumnOrName) -> Column:
    """Round a score so floating-point error does not affect threshold checks or ties."""
    return F.round(score, SCORE_DECIMALS)
