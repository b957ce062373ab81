"""String, set and geographic similarity and distance functions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    arrow_udf,
    asin,
    coalesce,
    concat,
    cos,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    radians,
    regexp_extract,
    regexp_replace,
    sin,
    sqrt,
    substring,
    upper,
    when,
)

from kinfold.functions.numbers import SCORE_DECIMALS, safe_divide
from kinfold.functions.text import ColumnOrName, null_to_empty, empty_to_null

EARTH_RADIUS_KM = 6371.0

_MAX_MATRIX_CHARACTERS = 2**20


def edit_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Levenshtein distance in code points, treating null as an empty string."""
    a, b = null_to_empty(left), null_to_empty(right)
    return when(a == b, 0).otherwise(levenshtein(a, b))


def edit_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return 1 - edit distance / max length, treating null as empty. Two empty strings score 1."""
    max_length = greatest(length(left), length(right), lit(1))
    return 1 - edit_distance(left, right) / max_length


def field_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `edit_similarity`, or 0 if either value is null, as null is no evidence of a match."""
    return when(isnull(left) | isnull(right), 0.0).otherwise(
        edit_similarity(left, right)
    )


def shared_prefix_length(
    left: ColumnOrName, right: ColumnOrName, max_length: int
) -> Column:
    """Return the case-insensitive common prefix length up to `max_length`, treating null as empty."""
    a, b = (
        substring(upper(null_to_empty(text)), 1, max_length) for text in (left, right)
    )
    # Uppercased text never contains "x", so it is a safe delimiter for the backreference pattern.
    return length(regexp_extract(concat(a, lit("x"), b), r"\A([^x]*)[^x]*+x\1", 1))


def soundex(text: ColumnOrName) -> Column:
    """Return the American Soundex code of the text's ASCII letters, or null if it has none."""
    return F.soundex(empty_to_null(regexp_replace(text, "[^A-Za-z]", "")))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard index of two deduplicated arrays; 0 if either is null or both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    return safe_divide(
        intersection_size, array_size(left) + array_size(right) - intersection_size
    )


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_a - lat_b) + cos_lat_product * haversine(lon_a - lon_b)
    return (
        2
        * EARTH_RADIUS_KM
        * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(F.abs(hav_angle))))
    )


def jaro_winkler(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaro-Winkler similarity, or 0 if either string is null or empty.

    Spark has no built-in for this. Equal and empty strings are scored natively, the rest in a UDF.
    """

    @arrow_udf("double")
    def score(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        return pa.array(
            _jaro_winkler(left_values.fill_null(""), right_values.fill_null(""))
        )

    a, b = null_to_empty(left), null_to_empty(right)
    trivial_score = when((a == "") | (b == ""), 0.0).when(a == b, 1.0)
    return coalesce(
        trivial_score, score(*(when(isnull(trivial_score), text) for text in (a, b)))
    )


def _jaro_winkler(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Bucket string pairs by length and score them in batches as code point matrices."""
    lengths = np.array([pc.utf8_length(texts).to_numpy() for texts in (left, right)])
    scores = np.zeros(len(left))
    length_buckets = np.frexp(lengths.max(axis=0))[1]
    for bits in np.unique(length_buckets[length_buckets > 0]).tolist():
        bucket_rows = np.flatnonzero(length_buckets == bits)
        width = 2**bits
        batch_size = max(_MAX_MATRIX_CHARACTERS // width, 1)
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            padded = np.array(
                [texts.take(rows).tolist() for texts in (left, right)], f"U{width}"
            )
            a, b = padded.view(np.int32).reshape(2, len(rows), width)
            scores[rows] = _jaro_winkler_batch(a, b, *lengths[:, rows])
    return scores


def _jaro_winkler_batch(
    a: np.ndarray, b: np.ndarray, len_a: np.ndarray, len_b: np.ndarray
) -> np.ndarray:
    positions = np.arange(a.shape[1])
    rows = np.arange(len(a))
    a[positions >= len_a[:, None]], b[positions >= len_b[:, None]] = -1, -2
    match_window = np.maximum(np.maximum(len_a, len_b) // 2 - 1, 0)[:, None]
    matched_a = np.zeros(a.shape, bool)
    matched_b = np.zeros(b.shape, bool)
    for pos in range(len_a.max()):
        candidates = (
            (b == a[:, [pos]]) & ~matched_b & (np.abs(positions - pos) <= match_window)
        )
        first_match = candidates.argmax(axis=1)
        matched_a[:, pos] = candidates[rows, first_match]
        matched_b[rows, first_match] |= matched_a[:, pos]
    matches = matched_a.sum(axis=1)
    out_of_order = np.bincount(
        np.repeat(rows, matches), a[matched_a] != b[matched_b], len(a)
    )
    jaro = (
        matches / len_a
        + matches / len_b
        + (matches - out_of_order // 2) / matches.clip(1)
    ) / 3
    prefix_len = (a[:, :4] == b[:, :4]).cumprod(axis=1).sum(axis=1)
    return np.where(
        jaro.round(SCORE_DECIMALS) > 0.7, jaro + 0.1 * prefix_len * (1 - jaro), jaro
    )
