"""Approximate nearest neighbour search by cosine similarity, with one `pruned_graph` per shard."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists

from kinfold.llm import batches, vector_blocks
from kinfold.llm.pruned_graph import BATCH_SIZE, GraphSettings, beam_search, build_graph
from kinfold.operators.staging import materialize

SHARD_ROWS = 8192
SEARCH_BEAM_WIDTH = 128


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build an index of `vectors` (vec_id, embedding) as a table that can be saved and reloaded.

    Each vector is assigned a shard (`block`) and a `node` in that shard. Duplicates in a shard share
    a node, and only one of them stores its `edges`. Rows with a null id are dropped, as are vectors
    that are null, zero or have a null or non-finite component. Duplicate ids keep the greatest
    vector. Short vectors are zero-padded. Other columns are ignored; empty input gives empty output.
    """
    vectors = vector_blocks.filter_valid_vectors(vectors, _is_nonzero_embedding())
    num_shards = vector_blocks.group_count(vectors, shard_rows)
    sharded = vectors.withColumn(
        "block", vector_blocks.hash_bucket("vec_id", num_shards, "block")
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in sharded.dtypes)
    return materialize(
        sharded.repartition(num_shards, "block")
        .groupBy("block")
        .applyInArrow(
            lambda shard: _build_shard(shard, settings),
            f"{schema}, node int, edges array<int>",
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM_WIDTH
) -> DataFrame:
    """Return each query's top `k` hits across all shards as (query_id, rank, vec_id, score).

    Queries are filtered as in `build_index` and never match their own id. The score is the cosine
    similarity of the original vectors in double precision, with ties broken by lowest id. A wider
    `beam` improves recall.
    """
    queries = vector_blocks.filter_valid_vectors(queries, _is_nonzero_embedding())
    num_shards = (index.agg(F.max("block")).first()[0] or 0) + 1
    search = partial(_search_shard, k, max(beam, 2 * k + 2))
    hits = vector_blocks.search_blocks(index, num_shards, queries, search, pa.float64())
    return vector_blocks.top_k_hits(hits, k)


def _is_nonzero_embedding() -> Column:
    return exists("embedding", lambda x: x != 0)


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("vec_id")
    unit_vectors = _l2_normalize(
        _rescale_vectors(*vector_blocks.to_padded_matrices(shard))
    )
    _, unique_idx, inverse_idx = np.unique(unit_vectors, True, True, axis=0)
    permutation = np.random.default_rng(len(unique_idx)).permutation(len(unique_idx))
    edges = build_graph(unit_vectors[unique_idx[permutation]], settings)
    nodes = np.argsort(permutation).astype(np.int32)[inverse_idx]
    edge_mask = (edges[nodes] < len(edges)) & (
        unique_idx[inverse_idx] == np.arange(len(shard))
    )[:, None]
    adjacency_lists = batches.to_list_array(
        edges[nodes][edge_mask], batches.lengths_to_offsets(edge_mask.sum(axis=1))
    )
    return shard.append_column("node", pa.array(nodes)).append_column(
        "edges", adjacency_lists
    )


def _search_shard(
    k: int, beam: int, shard: pa.Table, queries: pa.Table
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    shard_vectors, query_vectors = map(
        _rescale_vectors, vector_blocks.to_padded_matrices(shard, queries)
    )
    ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    node_starts = np.flatnonzero(batches.is_run_start(shard["node"].to_numpy()))
    # Duplicates tie, so only a node's k lowest ids can rank. Keep one extra in case one is the query.
    candidate_counts = np.minimum(np.diff(node_starts, append=len(shard)), k + 1)
    neighbours, offsets = batches.flatten_lists(shard["edges"].take(node_starts))
    edges = np.full(
        (len(node_starts), np.diff(offsets).max(initial=1)), len(node_starts), np.int32
    )
    edges[np.arange(edges.shape[1]) < np.diff(offsets)[:, None]] = neighbours
    unit_vectors = _l2_normalize(shard_vectors[node_starts])
    for start in range(0, len(query_vectors), BATCH_SIZE):
        nearest = beam_search(
            unit_vectors,
            edges,
            _l2_normalize(query_vectors[start : start + BATCH_SIZE]),
            beam,
        )
        # Beam search ranks in single precision, so over-fetch candidates for rescoring.
        row, rank = (nearest[:, : 2 * k + 2] < len(node_starts)).nonzero()
        nodes = nearest[row, rank]
        query_idx = np.repeat(start + row, candidate_counts[nodes])
        candidate_idx = batches.concat_ranges(
            node_starts[nodes], candidate_counts[nodes]
        )
        a = query_vectors[query_idx]
        b = shard_vectors[candidate_idx]
        cosines = (a * b).sum(axis=1) / (
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        )
        yield vector_blocks.local_top_k(
            query_ids[query_idx], ids[candidate_idx], cosines, k
        )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to keep its squared norm in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
