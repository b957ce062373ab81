"""Exact top-k search by integer inner product, using the three-phase uniform threshold algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). A score
is the sum of m partial scores, one per slice of the dimensions, so each block of vectors has m
local score lists per query.

1. Collect the top entries of each list. The k-th best score among them is a safe cutoff.
2. Send the cutoff to all blocks. A vector that reaches it has a partial score of at least the
   uniform threshold, cutoff / m, in some list, so only those entries are collected. Setting each
   missing partial score just below the threshold gives an upper bound for further pruning.
3. Look up the missing partial scores of the remaining candidates to get their exact scores.

All lists of a block are processed in one task, so the lookups need no shuffle. Each block emits at
most k hits per query, even if a third of all vectors tie.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, transform, when

from kinfold.llm import vector_blocks
from kinfold.operators.staging import materialize

BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 64
# Limit on score magnitude, leaving headroom for bounds and sentinel values in 64 bits.
_SCORE_LIMIT = 2**61


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each embedding component x to floor(scale * x), or null if x is not finite."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < np.inf, floor(x.cast("double") * scale))

    return vectors.withColumn("embedding", transform("embedding", quantize_component))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lists: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product as (query_id, rank, vec_id, score).

    Both inputs need a vec_id and an integer embedding; other columns are ignored. A query never
    matches its own id, and ties are broken by the smaller id. If there are fewer than `k` other
    vectors, all are returned.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector, and short vectors are zero-padded. Empty input produces empty output. Norms
    large enough to overflow a score raise an error. `lists` and `block_rows` do not affect results.
    """
    vectors, queries = (
        materialize(vector_blocks.filter_valid_vectors(df)) for df in (vectors, queries)
    )
    num_blocks = vector_blocks.group_count(vectors, block_rows)
    blocked_vectors = vectors.withColumn(
        "block", vector_blocks.hash_bucket("vec_id", num_blocks, "block")
    )
    # With more blocks, fewer candidates are needed from each to get a tight cutoff.
    depth = min(k, 2 * k // num_blocks + 1)
    initial_hits = vector_blocks.search_blocks(
        blocked_vectors, num_blocks, queries, partial(_heads, lists, depth), pa.int64()
    )
    kth_hits = vector_blocks.top_k_hits(initial_hits, k).where(col("rank") == k)
    cutoffs = kth_hits.select("query_id", "score").toDF("vec_id", "cutoff")
    queries_with_cutoffs = materialize(queries.join(cutoffs, "vec_id", "left"))
    hits = vector_blocks.search_blocks(
        blocked_vectors,
        num_blocks,
        queries_with_cutoffs,
        partial(_top_k_above_cutoff, lists, k),
        pa.int64(),
    )
    return vector_blocks.top_k_hits(hits, k)


def _heads(
    lists: int, depth: int, block: pa.Table, queries: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `depth` hits among the vectors in the top `depth` of any list."""
    vec_ids = block["vec_id"].to_numpy()
    for query_batch, partial_scores in _compute_partial_scores(lists, block, queries):
        top_idx = np.argpartition(-partial_scores, min(depth, len(block)) - 1)[
            ..., :depth
        ]
        is_candidate = np.zeros(partial_scores.shape[1:], bool)
        is_candidate[np.arange(len(query_batch))[:, None], top_idx] = True
        query_idx, vec_idx = is_candidate.nonzero()
        query_ids = query_batch["vec_id"].to_numpy()[query_idx]
        scores = partial_scores[:, query_idx, vec_idx].sum(axis=0)
        yield vector_blocks.local_top_k(query_ids, vec_ids[vec_idx], scores, depth)


def _top_k_above_cutoff(
    lists: int, k: int, block: pa.Table, queries: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` hits that score at or above its cutoff, if it has one."""
    vec_ids = block["vec_id"].to_numpy()
    for query_batch, partial_scores in _compute_partial_scores(lists, block, queries):
        cutoffs = query_batch["cutoff"].fill_null(-_SCORE_LIMIT).to_numpy()
        thresholds = -(-cutoffs // lists)
        meets_threshold = partial_scores >= thresholds[:, None]
        query_idx, vec_idx = meets_threshold.any(axis=0).nonzero()
        entries = partial_scores[:, query_idx, vec_idx]
        is_known = meets_threshold[:, query_idx, vec_idx]
        upper_bounds = np.where(is_known, entries, thresholds[query_idx] - 1).sum(
            axis=0
        )
        candidates = np.flatnonzero(upper_bounds >= cutoffs[query_idx])
        query_idx = query_idx[candidates]
        vec_idx = vec_idx[candidates]
        scores = entries[:, candidates].sum(axis=0)
        meets_cutoff = scores >= cutoffs[query_idx]
        query_ids = query_batch["vec_id"].to_numpy()[query_idx[meets_cutoff]]
        yield vector_blocks.local_top_k(
            query_ids, vec_ids[vec_idx[meets_cutoff]], scores[meets_cutoff], k
        )


def _compute_partial_scores(
    lists: int, block: pa.Table, queries: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each query batch with its partial scores, indexed by (list, query, vector)."""
    block_vectors, query_vectors = vector_blocks.to_padded_matrices(block, queries)
    score_bound = (
        np.linalg.norm(block_vectors, axis=1).max()
        * np.linalg.norm(query_vectors, axis=1).max()
    )
    if score_bound >= _SCORE_LIMIT:
        raise ValueError("inner products could overflow 64 bits; use a smaller scale")
    # Matrix multiplication is much faster in float64, and is exact for sums of this size.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    block_vectors, query_vectors = (
        np.array_split(matrix.astype(dtype), lists, axis=1)
        for matrix in (block_vectors, query_vectors)
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        partial_scores = np.array(
            [q[batch_slice] @ v.T for q, v in zip(query_vectors, block_vectors)],
            np.int64,
        )
        is_self_match = (
            queries["vec_id"][batch_slice].to_numpy()[:, None]
            == block["vec_id"].to_numpy()
        )
        partial_scores[:, is_self_match] = -_SCORE_LIMIT // lists
        yield queries[batch_slice], partial_scores
