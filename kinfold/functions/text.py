"""String cleaning functions. Whitespace means ASCII whitespace, and lengths are in code points."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.types import StringType

ColumnOrName = Column | str

WHITESPACE = " \t\n\x0b\f\r"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_condition(condition: Column | str) -> Column:
    """Convert a Column or SQL predicate to a boolean Column, treating null as false."""
    predicate = expr(condition) if isinstance(condition, str) else condition
    return coalesce(predicate, lit(False))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(regexp_replace(text, r"\s+", " "))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return trim(null_to_empty(as_column(text).cast("string"))) != ""


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches `pattern`. Unlike `$`, this allows no trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def words(text: ColumnOrName) -> Column:
    """Return the distinct space-separated words of the text."""
    return array_remove(array_distinct(split(text, " ")), "")


def title_case(text: ColumnOrName) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest."""

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))

    return array_join(transform(split(text, " "), capitalize), " ")


def normalize_nfkc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFKC. Spark has no built-in for this, so non-ASCII values use a UDF."""

    @pandas_udf(StringType())
    def normalize(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFKC")

    non_ascii = when(octet_length(text) > length(text), as_column(text))
    return coalesce(normalize(non_ascii), text)
