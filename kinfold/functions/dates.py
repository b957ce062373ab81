"""Date and time helpers, independent of the session time zone. Unparseable input returns null."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    lit,
    regexp_replace,
    substring,
    unix_micros,
    upper,
    when,
)

from kinfold.functions.text import ColumnOrName, as_column, is_full_match

MONTH_NAMES = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()

# Timestamp format for text-based output; preserves microsecond precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(year, month, day, tzinfo=UTC)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null unless it is a valid calendar date."""
    return when(
        is_full_match(text, _ISO_DATE_PATTERN), as_column(text).try_cast("date")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date using the first format that yields a valid result.

    The formats are 2021-03-05, 3/5/2021 (month first, then day first), 20210305 and Mar 5, 2021.
    """
    slash_pattern = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})"
    compact_pattern = f"({_YEAR_PATTERN})([0-9]{{2}})([0-9]{{2}})"
    return coalesce(
        parse_iso_date(text),
        _parse_date_with_pattern(text, slash_pattern, "$3-$1-$2"),
        _parse_date_with_pattern(text, slash_pattern, "$3-$2-$1"),
        _parse_date_with_pattern(text, compact_pattern, "$1-$2-$3"),
        _parse_month_name_date(text),
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """The timestamp, if the text is a real UTC time written like 2025-03-27T15:33:39Z."""
    pattern = _ISO_DATE_PATTERN + "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
    return when(is_full_match(text, pattern), as_column(text).try_cast("timestamp"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from `start` to `end`, negative if `end` is earlier."""
    return seconds_between(start, end) / 3600


def _parse_date_with_pattern(
    text: ColumnOrName, pattern: str, replacement: Column | str
) -> Column:
    reordered = regexp_replace(text, pattern, replacement)
    return when(is_full_match(text, pattern), reordered.try_cast("date"))


def _parse_month_name_date(text: ColumnOrName) -> Column:
    month = find_in_set(upper(substring(text, 1, 3)), lit(",".join(MONTH_NAMES)))
    pattern = f"[A-Za-z]{{3}} ([0-9]{{1,2}}), ({_YEAR_PATTERN})"
    return _parse_date_with_pattern(
        text, pattern, concat(lit("$2-"), month.cast("string"), lit("-$1"))
    )
