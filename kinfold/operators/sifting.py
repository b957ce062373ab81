"""Bloom filter pruning to avoid shuffling rows that have no join match.

A key set too large to broadcast still fits in a Bloom filter of about one byte per key, where each
key sets four bits of one word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). The filter only affects which rows are shuffled, never the result. Its size is
capped, so the false positive rate rises beyond roughly ten million keys.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kinfold.functions.text import as_condition
from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import MeasuredFrame, materialize_measured

MAX_FILTER_WORDS = 2**20

_KEYS_PER_WORD = 8


def split_by_bloom_filter(
    materialized_df: DataFrame, lookup: MeasuredFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose keys may be in the lookup and those that definitely are not."""
    num_words = min(lookup.count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def get_bit_positions(*key_columns: Column) -> tuple[Column, list[Column]]:
        key_hash = xxhash64(*key_columns)
        bits = [
            shiftright(key_hash, n).bitwiseAND(63).cast("int") for n in (40, 46, 52, 58)
        ]
        return pmod(key_hash, lit(num_words)), bits

    word_index, bits = get_bit_positions(
        *(col(key).try_cast(materialized_df.schema[key].dataType) for key in keys)
    )
    masks = (call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in bits)
    bloom_filter = lookup.rows.groupBy(word_index.alias("_word")).agg(
        bit_or(reduce(Column.bitwiseOR, masks)).alias("_marks")
    )
    word_index, bits = get_bit_positions(*map(col, keys))
    joined = materialized_df.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = as_condition(
        reduce(and_, (getbit("_marks", bit) == 1 for bit in bits))
    )
    return tuple(
        joined.where(condition).drop(*bloom_filter.columns)
        for condition in (might_match, ~might_match)
    )


def join_sparse_lookup(
    materialized_df: DataFrame,
    lookup: MeasuredFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a "left" or "left_semi" `join_lookup`, optimized for when most rows have no match."""
    if how not in ("left", "left_semi"):
        raise ValueError(f"cannot attach by a {how!r} join")
    if lookup.is_small:
        return join_lookup(materialized_df, lookup.for_join, keys, how)
    candidates, unmatched = split_by_bloom_filter(materialized_df, lookup, keys)
    joined = join_lookup(candidates, lookup.rows, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def find_duplicate_candidates(materialized_df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key, plus some false positives. Only hashes are shuffled."""
    hashed = materialized_df.withColumn("_hash", xxhash64(key))
    duplicate_hashes = materialize_measured(
        hashed.groupBy("_hash").count().where(col("count") > 1).select("_hash")
    )
    return split_by_bloom_filter(hashed, duplicate_hashes, ["_hash"])[0].drop("_hash")
