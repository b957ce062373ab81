"""Build and search one shard's directed nearest-neighbour graph over unit vectors, in batches.

Based on Subramanya et al., "DiskANN" (2019), with batch insertion from Manohar et al.,
"ParlayANN" (2024). The metric is cosine distance. The graph is stored as a matrix of adjacency
lists, with the node count as the sentinel for an empty slot. Nodes must be in random order,
because the first ones are the entry points for every search.
"""

from typing import NamedTuple

import numpy as np

BATCH_SIZE = 256

# Number of beam nodes expanded per search step.
_EXPANSIONS_PER_STEP = 4
# A beam entry packs, from high to low bits: distance, node id, expanded flag.
_EMPTY_ENTRY = np.iinfo(np.int64).max


class GraphSettings(NamedTuple):
    """Build settings: `degree` is the maximum out-degree and `build_beam` the search beam width.

    An edge is pruned if a selected neighbour is closer to its target by a factor of `relaxation`.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def build_graph(
    vectors: np.ndarray, settings: GraphSettings = GraphSettings()
) -> np.ndarray:
    """Insert nodes in growing batches: search, prune the visited nodes, and add reverse edges."""
    num_nodes, degree = len(vectors), settings.degree
    # The second half of each row buffers reverse edges to amortize the cost of pruning.
    edges = np.full((num_nodes + 1, 2 * degree), num_nodes, np.int32)
    num_inserted = 1
    while num_inserted < num_nodes:
        nodes = np.arange(
            num_inserted, min(num_inserted + min(num_inserted, BATCH_SIZE), num_nodes)
        )
        num_entry_points = min(_num_entry_points(num_nodes), num_inserted)
        visited = _search(
            vectors, edges, vectors[nodes], num_entry_points, settings.build_beam
        )
        edges[nodes, :degree] = _robust_prune(vectors, nodes, visited, settings)
        _add_reverse_edges(vectors, edges, nodes, settings)
        num_inserted += len(nodes)
    overflowing = np.flatnonzero(edges[:, degree] < num_nodes)
    edges[overflowing, :degree] = _robust_prune(
        vectors, overflowing, edges[overflowing], settings
    )
    return edges[:num_nodes, :degree]


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the nodes expanded for each query in the batch, nearest first."""
    edges = np.pad(edges, ((0, 1), (0, 0)), constant_values=len(vectors))
    return _search(vectors, edges, queries, _num_entry_points(len(vectors)), beam_width)


def _num_entry_points(num_nodes: int) -> int:
    """Return an entry point count large enough to cover tight clusters with few incoming edges."""
    return min(num_nodes, max(num_nodes // 16, 64))


def _search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    num_entry_points: int,
    beam_width: int,
) -> np.ndarray:
    num_nodes = len(vectors)
    active = np.arange(len(queries))
    seen = np.zeros((len(queries), num_nodes + 1), bool)
    seen[:, :num_entry_points] = seen[:, num_nodes] = True
    beam = np.sort(
        _pack_entries(
            queries @ vectors[:num_entry_points].T, np.arange(num_entry_points)
        )
    )[:, :beam_width]
    visited = []
    while len(active):
        is_unexpanded = beam & 1 == 0
        ranks = np.cumsum(is_unexpanded, axis=1) * is_unexpanded
        candidates = np.full(
            (len(beam), _EXPANSIONS_PER_STEP, edges.shape[1]), _EMPTY_ENTRY
        )
        for rank in range(_EXPANSIONS_PER_STEP):
            rows, cols = (ranks == rank + 1).nonzero()
            visited.append(np.full(len(queries), _EMPTY_ENTRY))
            visited[-1][active[rows]] = entries = beam[rows, cols]
            beam[rows, cols] = entries | 1
            neighbours = edges[_unpack_nodes(entries, num_nodes)]
            flat_indices = active[rows, None] * (num_nodes + 1) + neighbours
            row, slot = (~seen.take(flat_indices)).nonzero()
            seen.put(flat_indices, True)
            new_nodes = neighbours[row, slot]
            query_ids = active[rows[row]]
            cosines = np.einsum(
                "ij,ij->i", vectors.take(new_nodes, 0), queries.take(query_ids, 0)
            )
            candidates[rows[row], rank, slot] = _pack_entries(cosines, new_nodes)
        beam = np.sort(np.hstack([beam, candidates.reshape(len(beam), -1)]))[
            :, :beam_width
        ]
        has_unexpanded = (beam & 1 == 0).any(axis=1)
        beam = beam[has_unexpanded]
        active = active[has_unexpanded]
    nodes = _unpack_nodes(np.sort(np.column_stack(visited)), num_nodes)
    return nodes[:, (nodes < num_nodes).any(axis=0)]


def _pack_entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.abs(1 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(entries: np.ndarray, num_nodes: int) -> np.ndarray:
    return np.minimum((entries & 0xFFFFFFFF) >> 1, num_nodes)


def _robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates occluded by a selected one.

    A strict pass selects the most diverse edges, and a relaxed pass adds more. Remaining slots go
    to the nearest unselected candidates, so a tight cluster's centre can't occlude all its members.
    """
    num_nodes, degree = len(vectors), settings.degree
    edges = np.full((len(nodes), degree), num_nodes, np.int32)
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        candidate_vecs = vectors.take(candidates[batch], 0, mode="clip")
        distances = 1 - (candidate_vecs @ vectors[nodes[batch], :, None])[..., 0]
        rows, order = np.arange(len(candidate_vecs))[:, None], np.argsort(distances)
        candidate_ids, distances, candidate_vecs = (
            a[rows, order] for a in (candidates[batch], distances, candidate_vecs)
        )
        pairwise_dist = 1 - candidate_vecs @ candidate_vecs.swapaxes(1, 2)
        dist_to_selected = np.full(distances.shape, np.inf, np.float32)
        is_available = candidate_ids < num_nodes
        num_selected = np.zeros(len(candidate_ids), np.intp)
        for strictness in (1, 1 / settings.relaxation, 0):
            while (
                is_eligible := is_available
                & (dist_to_selected > strictness * distances)
            ).any():
                row = np.flatnonzero(is_eligible.any(axis=1))
                col = is_eligible[row].argmax(axis=1)
                edges[start + row, num_selected[row]] = candidate_ids[row, col]
                dist_to_selected[row] = np.minimum(
                    dist_to_selected[row], pairwise_dist[row, col]
                )
                num_selected[row] += 1
                is_available[row, col] = is_available[num_selected == degree] = False
    return edges


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges for the new nodes, and prune any adjacency lists that overflow."""
    num_nodes, capacity = len(vectors), edges.shape[1]
    row, slot = (edges[nodes] < num_nodes).nonzero()
    edge_keys = np.sort(edges[nodes[row], slot] * np.int64(num_nodes) + nodes[row])
    edge_targets, edge_sources = np.divmod(edge_keys, num_nodes)
    targets, first_indices, row, num_incoming = np.unique(
        edge_targets, True, True, True
    )
    out_degrees = (edges[targets] < num_nodes).sum(axis=1)
    adjacency = np.pad(
        edges[targets], ((0, 0), (0, num_incoming.max())), constant_values=num_nodes
    )
    adjacency[
        row, out_degrees[row] + np.arange(len(edge_targets)) - first_indices[row]
    ] = edge_sources
    overflowing = np.flatnonzero(out_degrees + num_incoming > capacity)
    pruned = _robust_prune(
        vectors, targets[overflowing], adjacency[overflowing], settings
    )
    adjacency[overflowing] = num_nodes
    adjacency[overflowing, : settings.degree] = pruned
    edges[targets] = adjacency[:, :capacity]
