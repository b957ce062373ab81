"""Exact set similarity self-join using Jaccard distance and Voronoi partitioning.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008), and Das Sarma, He and Chaudhuri,
"ClusterJoin" (2014). A region holds residents (its inner set) and visitors (its replicated outer
set), and is responsible for every pair that includes a resident. Pivots partition it into Voronoi
cells, with each resident assigned to the cell of its nearest pivot. By the triangle inequality, a
set can only have neighbors within the radius in cells whose pivot is at most twice the radius
further away than its nearest pivot, so it is replicated only to those cells. Residents are only
replicated to lower-numbered cells, which avoids duplicate pairs. Cells are partitioned recursively,
and every pair within the radius is emitted by exactly one of them.

Regions too large for one task are split by Spark jobs; smaller ones are split within their task.
When pivots prune too few comparisons, as in a dense cluster of near-duplicates, the region is
compared in tiles of bounded size instead.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from kinfold.llm import batches
from kinfold.llm.scratch import ScratchDirectory
from kinfold.operators.joins import join_lookup
from kinfold.operators.ranking import top_per_key
from kinfold.operators.staging import materialize_measured

REGION_LOAD = 2**20
PIVOTS = 8

# A member's load is its shingle count plus this overhead, which also caps the members per task.
_MEMBER_OVERHEAD = 512
# Split a region only if its cells' total comparison cost is at most this fraction of its own.
_MAX_SPLIT_COST_RATIO = 0.75
# Shingles that occur in more sets than this are counted by matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 8
_PRODUCT_COLUMNS = 2048
_ROUNDING_MARGIN = 1e-9

_MEMBER_COLUMNS = ("doc_id", "copies", "shingles")

ShingleSets = Sequence[np.ndarray]


def join_regions(
    members: DataFrame,
    threshold: Fraction,
    scratch: ScratchDirectory,
    max_region_load: int = REGION_LOAD,
) -> DataFrame:
    """Link the members of each region whose Jaccard similarity is at least `threshold`.

    `members` has columns (region, doc_id, copies, shingles). Links are aggregated locally into rows
    of (doc_id, root, links), where `links` is the total `copies` of the linked sets and `root`
    identifies the local connected component. A set may have several rows, whose `links` add up.
    """
    members = members.select("region", lit(True).alias("is_resident"), *_MEMBER_COLUMNS)
    leaf_regions = []
    while True:
        loads = _aggregate_loads(members, "region")
        oversized = materialize_measured(
            loads.where(col("residents") + col("visitors") > max_region_load)
        )
        if not oversized.count:
            break
        leaf_regions.append(
            join_lookup(members, oversized.for_join, ["region"], "left_anti")
        )
        oversized_members = join_lookup(
            members, oversized.for_join, ["region"], "inner"
        )
        assigned = _assign_cells(
            oversized_members, float(1 - threshold), max_region_load, scratch
        )
        to_split = materialize_measured(
            _select_regions_to_split(assigned, oversized.rows)
        ).for_join
        leaf_regions.append(
            _split_into_tiles(
                join_lookup(assigned, to_split, ["region"], "left_anti"),
                max_region_load,
            )
        )
        members = _explode_cells(
            join_lookup(assigned, to_split, ["region"], "left_semi")
        ).drop("parent")
    regions = reduce(DataFrame.unionByName, [*leaf_regions, members]).groupBy("region")
    return regions.applyInArrow(
        lambda region: _join_region_locally(region, threshold),
        "doc_id bigint, root bigint, links bigint",
    )


def _aggregate_loads(members: DataFrame, *keys: str) -> DataFrame:
    load = size("shingles") + _MEMBER_OVERHEAD
    return members.groupBy(*keys).agg(
        F.sum(when(col("is_resident"), load).otherwise(0)).alias("residents"),
        F.sum(when(col("is_resident"), 0).otherwise(load)).alias("visitors"),
    )


def _comparison_cost(residents, visitors):
    return residents * (residents / 2 + visitors)


def _assign_cells(
    members: DataFrame, radius: float, max_region_load: int, scratch: ScratchDirectory
) -> DataFrame:
    """Add each member's nearest-pivot cell (`home`) and all the `cells` it is assigned to."""
    num_chunks = ceil((col("residents") + col("visitors")) / max_region_load)
    member_hash = xxhash64("region", "doc_id")
    pivots = top_per_key(
        members.where("is_resident"),
        ["region"],
        [member_hash, "doc_id"],
        PIVOTS,
        "cell",
    )
    chunk_ids = explode(sequence(lit(0), num_chunks - 1)).alias("chunk")
    pivots = scratch.store(pivots).select("region", chunk_ids, "cell", "shingles")
    chunked = members.withColumn("chunk", pmod(member_hash, num_chunks))

    def assign_chunk(chunk: pa.Table, region_pivots: pa.Table) -> pa.Table:
        distances = _pivot_distances(
            _extract_shingle_sets(chunk),
            _extract_shingle_sets(region_pivots.sort_by("cell")),
        )
        home_cells, cell_mask = _cell_memberships(
            distances, chunk["is_resident"].to_numpy(), radius
        )
        cells = batches.to_list_array(
            cell_mask.nonzero()[1], batches.lengths_to_offsets(cell_mask.sum(axis=1))
        )
        return chunk.append_column("home", pa.array(home_cells)).append_column(
            "cells", cells
        )

    cogrouped = chunked.groupBy("region", "chunk").cogroup(
        pivots.groupBy("region", "chunk")
    )
    columns = ", ".join(f"{name} {dtype}" for name, dtype in chunked.dtypes)
    schema = f"{columns}, home bigint, cells array<bigint>"
    return scratch.store(cogrouped.applyInArrow(assign_chunk, schema))


def _explode_cells(assigned: DataFrame) -> DataFrame:
    return assigned.withColumn("cell", explode("cells")).select(
        col("region").alias("parent"),
        concat_ws("/", "region", "cell").alias("region"),
        (col("is_resident") & (col("cell") == col("home"))).alias("is_resident"),
        *_MEMBER_COLUMNS,
    )


def _select_regions_to_split(assigned: DataFrame, loads: DataFrame) -> DataFrame:
    cost = _comparison_cost(col("residents"), col("visitors"))
    by_parent = _aggregate_loads(_explode_cells(assigned), "parent", "region").groupBy(
        col("parent").alias("region")
    )
    split_costs = loads.join(by_parent.agg(F.sum(cost).alias("in_cells")), "region")
    return split_costs.where(col("in_cells") <= _MAX_SPLIT_COST_RATIO * cost).select(
        "region"
    )


def _split_into_tiles(members: DataFrame, max_region_load: int) -> DataFrame:
    """Hash members into buckets and pair each resident bucket with itself and every later bucket.

    Each pair of buckets (a tile) becomes a region. Residents of the same bucket are compared only
    in the diagonal tile. In tiles with a later bucket, their `is_resident` is null, which means
    "compare with visitors only".
    """

    def count_buckets(load_column: str) -> Column:
        return ceil(2 * col(load_column) / max_region_load)

    doc_hash = xxhash64("doc_id")
    resident_buckets = count_buckets("residents")
    visitor_buckets = count_buckets("visitors")
    bucket = when(col("is_resident"), pmod(doc_hash, resident_buckets)).otherwise(
        resident_buckets + pmod(doc_hash, visitor_buckets)
    )
    last_partner = (
        resident_buckets - 1 + when(col("is_resident"), visitor_buckets).otherwise(0)
    )
    partner = col("partner")
    tile = concat_ws(":", "region", least(bucket, partner), greatest(bucket, partner))
    is_resident = when(bucket >= partner, bucket == partner).alias("is_resident")
    paired = members.withColumn("partner", explode(sequence(lit(0), last_partner)))
    return paired.select(tile.alias("region"), is_resident, *_MEMBER_COLUMNS)


def _join_region_locally(region: pa.Table, threshold: Fraction) -> pa.Table:
    region = region.sort_by("doc_id")
    is_resident = region["is_resident"].fill_null(True).to_numpy()
    left, right = np.concatenate(
        list(_find_links(_extract_shingle_sets(region), is_resident, threshold)), axis=1
    )
    if region["is_resident"].null_count:
        is_cross_bucket = is_resident[left] != is_resident[right]
        left = left[is_cross_bucket]
        right = right[is_cross_bucket]
    ids = region["doc_id"].to_numpy()
    copies = region["copies"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return pa.table({"doc_id": ids, "root": ids[roots], "links": links}).filter(
        links > 0
    )


def _find_links(
    sets: ShingleSets, is_resident: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield a region's similar pairs as indices into `sets`, one cell at a time."""
    rng = np.random.default_rng(len(sets))
    regions = [(np.arange(len(sets), dtype=np.int32), is_resident)]
    while regions:
        indices, resident_mask = regions.pop()
        region_sets = [sets[index] for index in indices]
        if resident_mask.sum() > PIVOTS:
            pivots = [
                region_sets[i]
                for i in rng.choice(
                    np.flatnonzero(resident_mask), PIVOTS, replace=False
                )
            ]
            home_cells, cell_mask = _cell_memberships(
                _pivot_distances(region_sets, pivots),
                resident_mask,
                float(1 - threshold),
            )
            cells = [
                (indices[in_cell], (resident_mask & (home_cells == cell))[in_cell])
                for cell, in_cell in enumerate(cell_mask.T)
            ]
            if sum(
                _estimate_cost(mask) for _, mask in cells
            ) <= _MAX_SPLIT_COST_RATIO * _estimate_cost(resident_mask):
                regions += cells
                continue
        yield indices[_similar_pairs(region_sets, resident_mask, threshold)]


def _estimate_cost(is_resident: np.ndarray) -> float:
    return _comparison_cost(is_resident.sum(), (~is_resident).sum())


def _cell_memberships(
    distances: np.ndarray, is_resident: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's nearest pivot and a (member, cell) boolean membership mask."""
    home_cells = distances.argmin(axis=1)
    in_range = (
        distances
        <= distances.min(axis=1, keepdims=True) + 2 * radius + _ROUNDING_MARGIN
    )
    is_later_cell = np.arange(distances.shape[1]) > home_cells[:, None]
    return home_cells, in_range & ~(is_later_cell & is_resident[:, None])


def _pivot_distances(sets: ShingleSets, pivots: ShingleSets) -> np.ndarray:
    sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
    shingles = np.concatenate([pivots[0][:0], *sets])
    offsets = batches.lengths_to_offsets(sizes)
    columns = []
    for pivot in pivots:
        in_pivot = pivot.take(np.searchsorted(pivot, shingles), mode="clip") == shingles
        overlaps = np.diff(batches.lengths_to_offsets(in_pivot)[offsets])
        columns.append(1 - overlaps / (sizes + len(pivot) - overlaps))
    return np.column_stack(columns)


def _similar_pairs(
    sets: ShingleSets, is_resident: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Compare all pairs using integer arithmetic and return similar pairs that include a resident."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    overlaps = _intersection_sizes(sets)
    is_similar = np.zeros(overlaps.shape, bool)
    for i in range(1, len(sets)):
        intersection_sizes = overlaps[i, :i].astype(np.int64)
        union_sizes = sizes[:i] + sizes[i] - intersection_sizes
        is_similar[i, :i] = (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes
        )
    return np.array((is_similar & (is_resident | is_resident[:, None])).nonzero())


def _intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes, valid only below the diagonal."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(shingle_set) for shingle_set in sets]
    )[order]
    shingle_ids = np.cumsum(batches.is_run_start(shingles[order]), dtype=np.int32)
    frequencies = np.bincount(shingle_ids)[shingle_ids]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    is_rare = (frequencies > 1) & (frequencies <= _RARE_SHINGLE_THRESHOLD)
    rows = set_ids[is_rare]
    columns = shingle_ids[is_rare]
    for gap in range(1, min(_RARE_SHINGLE_THRESHOLD, len(sets))):
        matches = np.flatnonzero(columns[gap:] == columns[:-gap])
        np.add.at(
            overlaps.ravel(),
            rows[matches + gap] * len(sets) + rows[matches],
            np.int32(1),
        )

    rows = set_ids[frequencies > _RARE_SHINGLE_THRESHOLD]
    columns = (
        np.cumsum(
            batches.is_run_start(shingle_ids[frequencies > _RARE_SHINGLE_THRESHOLD])
        )
        - 1
    )
    for start in range(0, columns.max(initial=-1) + 1, _PRODUCT_COLUMNS):
        block = slice(*np.searchsorted(columns, [start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _extract_shingle_sets(members: pa.Table) -> ShingleSets:
    shingles, offsets = batches.flatten_lists(members["shingles"])
    return np.split(shingles.view(np.uint64), offsets[1:])[:-1]
