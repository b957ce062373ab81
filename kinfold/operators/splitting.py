"""Split clusters only as far as needed to satisfy cannot-link constraints (`refused` pairs).

Each record starts as its own component, and linked components are merged unless a constraint
separates them. The resulting components are connected, satisfy every constraint, and cannot be
merged further. A cluster with few edges is processed in one task, strongest links first. A larger
one is first contracted in rounds, in which components merge into a neighbour independently, so a
high-degree vertex is never handled by a single task.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from kinfold.operators.joins import (
    join_lookup,
    join_pair_records,
    pair_columns,
    order_pair_ids,
)
from kinfold.operators.staging import materialize, materialize_measured

MAX_EDGES_PER_TASK = 100_000


def split_clusters(
    members: DataFrame, pairs: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign each `id` in `members` a new `_cluster_id`: the minimum id of its component.

    `pairs` holds the links and cannot-link constraints within the clusters: `id_left`, `id_right`,
    `_cluster_id`, `strength`, and `refused`, which overrides any link between the same two ids.
    """
    edges = materialize(_merge_parallel_edges(pairs))
    seed = 0
    components = members.select("id", col("id").alias("part"))
    while True:
        cluster_stats = edges.groupBy("_cluster_id").agg(
            count("*").alias("size"), bool_and("refused").alias("done")
        )
        pending_clusters = cluster_stats.where(~col("done"))
        large_clusters = materialize_measured(
            pending_clusters.where(col("size") > max_edges_per_task).select(
                "_cluster_id"
            )
        )
        if not large_clusters.count:
            break
        large_cluster_edges = join_lookup(
            edges, large_clusters.for_join, ["_cluster_id"], "semi"
        )
        merges = materialize(_propose_merges(large_cluster_edges, seed))
        endpoint_targets = zip(("id_left", "id_right"), pair_columns("into"))
        remapped_edges = join_pair_records(edges, merges, "left").withColumns(
            {name: coalesce(target, name) for name, target in endpoint_targets}
        )
        edges = materialize(_merge_parallel_edges(remapped_edges))
        components = _apply_merges(components, merges)
        seed = seed + 1
    small_clusters = join_lookup(
        edges, pending_clusters, ["_cluster_id"], "semi"
    ).groupBy("_cluster_id")
    components = _apply_merges(
        components,
        small_clusters.applyInArrow(
            _merge_greedily, components.toDF("id", "into").schema
        ),
    )
    cluster_ids = components.groupBy("part").agg(F.min("id").alias("_cluster_id"))
    return join_lookup(components, cluster_ids, ["part"]).drop("part")


def _merge_parallel_edges(pairs: DataFrame) -> DataFrame:
    """Drop self-loops and aggregate to one edge per unordered pair of ids."""
    ordered_pairs = order_pair_ids(pairs.where(col("id_left") != col("id_right")))
    return ordered_pairs.groupBy("id_left", "id_right", "_cluster_id").agg(
        bool_or("refused").alias("refused"), F.max("strength").alias("strength")
    )


def _apply_merges(components: DataFrame, merges: DataFrame) -> DataFrame:
    joined = join_lookup(components, merges.toDF("part", "into"), ["part"])
    return materialize(joined.select("id", coalesce("into", "part").alias("part")))


def _propose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Pick about half the components as targets and map each other `id` to its best-linked target.

    If two components with a cannot-link constraint choose the same target (`into`), the one with
    the greater random rank skips this round.
    """

    def random_rank(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("id"))

    reversed_edges = edges.withColumns(
        {"id_left": col("id_right"), "id_right": col("id_left")}
    )
    directed_edges = edges.union(reversed_edges)
    can_merge = (
        ~col("refused")
        & (random_rank("id_left")["hash"] < 0)
        & (random_rank("id_right")["hash"] >= 0)
    )
    best_target = F.max(struct("strength", "id_right"))["id_right"].alias("into")
    proposals = materialize(
        directed_edges.where(can_merge)
        .groupBy(col("id_left").alias("id"))
        .agg(best_target)
    )
    constraints = directed_edges.where(
        col("refused") & (random_rank("id_left") > random_rank("id_right"))
    )
    constrained_proposals = join_pair_records(constraints, proposals)
    deferred_ids = (
        constrained_proposals.where(col("into_left") == col("into_right"))
        .select("id_left")
        .distinct()
    )
    return proposals.join(deferred_ids.toDF("id"), "id", "left_anti")


def _merge_greedily(edges: pa.Table) -> pa.Table:
    order = [("refused", "descending"), ("strength", "descending")]
    edges = edges.sort_by([*order, ("id_left", "ascending"), ("id_right", "ascending")])
    parents, constraints = {}, defaultdict(set)

    def find_root(vertex: object) -> object:
        while (parent := parents.setdefault(vertex, vertex)) != vertex:
            parents[vertex], vertex = parents[parent], parent
        return vertex

    for edge_index, edge in enumerate(edges.to_pylist()):
        roots = (find_root(edge["id_left"]), find_root(edge["id_right"]))
        source, target = sorted(roots, key=lambda root: len(constraints[root]))
        if edge["refused"]:
            constraints[source].add(edge_index)
            constraints[target].add(edge_index)
        elif source != target and constraints[source].isdisjoint(constraints[target]):
            parents[source] = target
            constraints[target] |= constraints.pop(source)
    columns = (list(parents), [find_root(vertex) for vertex in parents])
    return pa.table(
        [pa.array(ids, edges["id_left"].type) for ids in columns], ["id", "into"]
    )
