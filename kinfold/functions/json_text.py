"""Strict parsing and lossless serialization of JSON string columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    md5,
    regexp_replace,
    rlike,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from kinfold.functions.dates import TIMESTAMP_FORMAT
from kinfold.functions.text import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_object_fields(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Parse top-level `keys` into a struct of strings; null unless the input is one JSON object.

    Non-string values are returned as JSON text, where floating-point numbers may be reformatted.
    For duplicate keys, the last value is used.
    """
    schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _END_SENTINEL)]
    )
    return _parse_single_object(text, schema)


def parse_object_fields_verbatim(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Parse like `parse_object_fields`, but preserve number formatting such as 1.50 or 1e3.

    Valid JSON that may contain such numbers is parsed a second time with its numbers quoted.
    """
    next_number_pattern = (
        rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-])*+)(-?\d[\d.eE+-]*+)'
    )
    reparsed = parse_object_fields(
        regexp_replace(text, next_number_pattern, '$1"$2"'), keys
    )

    def restore_number_format(parsed: Column) -> Column:
        def merge_fields(verbatim: Column) -> Column:
            nested = {
                key: when(parsed[key].rlike(r"\A[\[{]"), parsed[key]) for key in keys
            }
            values = (coalesce(nested[key], verbatim[key]).alias(key) for key in keys)
            return struct(*values, parsed[_END_SENTINEL].alias(_END_SENTINEL))

        needs_reparse = isnotnull(parsed) & rlike(
            text, lit(r'"\s*+:\s*+(-0|-?\d++[.eE])')
        )
        return when(needs_reparse, _evaluate_once(reparsed, merge_fields)).otherwise(
            parsed
        )

    return _evaluate_once(parse_object_fields(text, keys), restore_number_format)


def parse_object_entries(text: ColumnOrName) -> Column:
    """Return top-level (key, value) strings in order; null unless the input is one JSON object."""
    return map_entries(_parse_single_object(text, MapType(StringType(), StringType())))


def blank_string_values(text: ColumnOrName) -> Column:
    """Empty all string values in valid JSON, to distinguish "12" from 12 when parsed as strings."""
    key_or_value_pattern = (
        rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
    )
    return regexp_replace(text, key_or_value_pattern, "$1$2$3")


def to_json(value: ColumnOrName) -> Column:
    """Serialize a struct to JSON, preserving null fields and microsecond precision."""
    return F.to_json(
        value, {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}
    )


def _parse_single_object(text: ColumnOrName, schema: DataType) -> Column:
    """Parse one JSON object, rejecting trailing content that `from_json` would ignore.

    The input is parsed as the first element of an array that must have exactly two elements. The
    second is a sentinel containing the input's own hash, so the input cannot forge it.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":"'), digest, lit('"}]'))
    items = from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (size(parsed) == 2) & (get(parsed, 1)[_END_SENTINEL] == digest)
        return when(is_valid, get(parsed, 0))

    return _evaluate_once(items, unwrap_if_valid)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound to a lambda variable so Spark evaluates it only once."""
    return get(transform(array(value), func), 0)
