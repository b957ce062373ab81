"""Cluster matched pairs into entities using the connected components of the match graph.

The graph is shrunk by randomised contraction (Bögeholz, Brand and Todor, "In-database Connected
Component Analysis", 2020). In each round every vertex merges into the vertex with the lowest hash
among itself and its neighbours. This removes a constant fraction of the vertices on average, even
on long chains. It runs as an aggregation, so a high-degree vertex's neighbours are never collected
in one task. Once the remaining edge count is small enough, a single task finishes the computation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from kinfold.operators.joins import join_lookup, join_pair_records, pair_columns
from kinfold.operators.sifting import join_sparse_lookup
from kinfold.operators.staging import (
    materialize,
    materialize_counted,
    materialize_measured,
)

MAX_LOCAL_EDGES = 200_000


def connected_components(
    links: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map every `id` linked to another to its `_cluster_id`, the smallest id in its component."""
    edges = _normalize_edges(links, "id")
    mappings = []
    while True:
        mappings.append(
            materialize_measured(_merge_into_neighbors(edges, seed=len(mappings)))
        )
        contracted = _normalize_edges(
            join_pair_records(edges, mappings[-1].for_join), "into"
        ).distinct()
        edges, edge_count = materialize_counted(contracted)
        if edge_count <= max_local_edges:
            break
    if edge_count:
        mappings.append(
            materialize_measured(
                edges.coalesce(1).mapInArrow(_local_components, mappings[0].rows.schema)
            )
        )
    roots = mappings.pop()
    for mapping in reversed(mappings):
        with_roots = join_lookup(
            mapping.rows, roots.for_join.toDF("into", "root"), ["into"]
        )
        roots = materialize_measured(
            with_roots.select("id", coalesce("root", "into").alias("into"))
        )
    cluster_ids = roots.for_join.groupBy("into").agg(F.min("id").alias("_cluster_id"))
    return join_lookup(roots.rows, cluster_ids, ["into"]).select("id", "_cluster_id")


def assign_clusters(
    records: DataFrame, links: DataFrame, confidence_col: str | None = None
) -> DataFrame:
    """Add `_cluster_id` to records with unique ids; an unlinked record is a singleton cluster.

    Links must reference existing records. If `confidence_col` is given, `_link_confidence` is added
    too, and its minimum within a cluster is the score of the cluster's weakest link. The records
    may be scanned twice to avoid shuffling the unlinked ones.
    """
    links = materialize(
        links.select("id_left", "id_right", *filter(None, [confidence_col]))
    )
    clusters = connected_components(links)
    if confidence_col:
        min_confidence = links.groupBy(col("id_left").alias("id")).agg(
            F.min(confidence_col).alias("_link_confidence")
        )
        clusters = clusters.join(min_confidence, "id", "left")
    clustered = join_sparse_lookup(records, materialize_measured(clusters), ["id"])
    return clustered.withColumn("_cluster_id", coalesce("_cluster_id", "id"))


def filter_valid_links(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Keep the pairs whose ids differ and both exist in `records`."""
    left, right = pair_columns("id")
    return join_pair_records(
        pairs.where(left != right), records.select("id"), "left_semi"
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct id pairs in both directions."""
    left, right = pair_columns("id")
    swapped = struct(right.alias("id_left"), left.alias("id_right"))
    return pairs.select(inline(array(struct(left, right), swapped))).distinct()


def with_cluster_size(clustered: DataFrame) -> DataFrame:
    """Add `cluster_size`. The input is materialized first because it is read twice."""
    clustered = materialize(clustered)
    sizes = clustered.groupBy("_cluster_id").agg(count("*").alias("cluster_size"))
    with_sizes = join_lookup(
        clustered, sizes.where(col("cluster_size") > 1), ["_cluster_id"]
    )
    return with_sizes.fillna(1, ["cluster_size"])


def intra_cluster_pairs(pairs: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return the pairs whose records are in the same cluster, with that `_cluster_id`."""
    left, right = pair_columns("_cluster_id")
    with_clusters = join_pair_records(pairs, clustered.select("id", "_cluster_id"))
    return with_clusters.where(left == right).select(
        *pairs.columns, left.alias("_cluster_id")
    )


def _normalize_edges(pairs: DataFrame, vertex_col: str) -> DataFrame:
    left, right = pair_columns(vertex_col)
    return pairs.where(left != right).select(
        least(left, right).alias("id_left"), greatest(left, right).alias("id_right")
    )


def _merge_into_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex `id` to `into`, the lowest-hashing vertex among itself and its neighbours."""
    endpoints = pair_columns("id")
    priorities = (
        struct(xxhash64(lit(seed), v).alias("lot"), v.alias("into")) for v in endpoints
    )
    candidates = edges.select(
        least(*priorities).alias("offer"), explode(array(*endpoints)).alias("id")
    )
    targets = candidates.groupBy(xxhash64("id"), "id").agg(
        F.min("offer").alias("offer")
    )
    return targets.select("id", "offer.into")


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the components of a bounded edge set in memory, using hooking and pointer jumping."""
    edges = pa.Table.from_batches(batches)
    vertices = pa.concat_arrays(
        [*edges[0].chunks, *edges[1].chunks]
    ).dictionary_encode()
    endpoints = vertices.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(vertices.dictionary))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        [vertices.dictionary, vertices.dictionary.take(root)], ["id", "into"]
    )
