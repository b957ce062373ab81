"""Blocked vector search: partition vectors into bounded blocks and search each per query group."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kinfold.llm.batches import flatten_lists
from kinfold.llm.tables import deduplicate_by_key
from kinfold.operators.ranking import top_per_key

QUERY_GROUP_ROWS = 4096


def filter_valid_vectors(
    vectors: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return (vec_id, embedding) rows that have an id, only finite values and satisfy `condition`.

    Rows are deduplicated by id, keeping the greatest vector.
    """
    df = vectors.select(col("vec_id").cast("bigint"), "embedding").where(
        isnotnull("vec_id")
    )
    df = df.where(forall("embedding", lambda x: F.abs(x) < math.inf))
    valid_vectors = df if condition is None else df.where(condition)
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def hash_bucket(key: str, num_buckets: int, salt: str) -> Column:
    """Hash `key` to a bucket in [0, `num_buckets`). Hashing ids avoids skew from equal vectors."""
    return pmod(xxhash64(lit(salt), key), lit(num_buckets)).cast("int")


def group_count(df: DataFrame, rows_per_group: int) -> int:
    """Return the number of groups needed to limit each to roughly `rows_per_group` rows."""
    return max(math.ceil(df.count() / rows_per_group), 1)


def search_blocks(
    blocked_vectors: DataFrame,
    num_blocks: int,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    score_type: pa.DataType,
) -> DataFrame:
    """Run `search_fn` on each `block` and query group, returning hits (query_id, vec_id, score)."""
    num_groups = group_count(queries, QUERY_GROUP_ROWS)
    hit_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search_tile(block: pa.Table, query_group: pa.Table) -> pa.Table:
        hit_batches = (
            search_fn(block, query_group) if len(block) and len(query_group) else []
        )
        return pa.Table.from_batches(hit_batches, hit_schema).combine_chunks()

    tiled_vectors = blocked_vectors.withColumn("group", explode_range(num_groups))
    tiled_queries = queries.withColumn(
        "group", hash_bucket("vec_id", num_groups, "group")
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    tiled_queries = tiled_queries.select(
        *(col(name).alias(name) for name in tiled_queries.columns)
    )
    tiled_queries = tiled_queries.withColumn("block", explode_range(num_blocks))
    tiles = tiled_vectors.groupBy("block", "group").cogroup(
        tiled_queries.groupBy("block", "group")
    )
    return tiles.applyInArrow(search_tile, from_arrow_schema(hit_schema))


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` hits with a 1-based `rank`, breaking ties by smaller vec_id."""
    ranked = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def local_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Keep a task's top `k` hits per query, excluding self-matches, to limit shuffle size."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    sorted_query_ids = query_ids[order]
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
    ).take(top_idx)


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's embeddings to a matrix, zero-padded to the longest in any table."""
    flattened = [flatten_lists(table["embedding"]) for table in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    padded = [
        np.zeros((len(offsets) - 1, width), values.dtype)
        for values, offsets in flattened
    ]
    for matrix, (values, offsets) in zip(padded, flattened):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return padded
