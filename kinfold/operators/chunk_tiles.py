"""The candidate filter from `chunks`, applied locally within each tile of a block.

Spark splits a block into tiles, and each task looks up its probes' rarest chunks in an inverted
index of its reference records. A record is thus shuffled once per tile instead of once per
character, and a near-duplicate pair is emitted once instead of once per shared chunk.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from kinfold.operators.chunks import chunk_width
from kinfold.operators.joins import (
    SIDES,
    TILE_COLUMNS,
    suffix_join_sides,
    pair_columns,
    replicate_to_tiles,
)
from kinfold.session import get_shuffle_partitions

# Only a few of a tile's pairs are compared, so each side can hold this multiple of the usual rows.
TILE_GROWTH = 32

_CANDIDATES_PER_STEP = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_INDEX_MASK = np.uint64(2**32 - 1)


def find_candidate_pairs(
    probes: DataFrame,
    reference: DataFrame,
    fields: Sequence[str],
    max_distance: float,
    tile_rows: int,
) -> DataFrame:
    """Return the ids and fields of pairs in the same `_block` that may be within `max_distance`.

    Distance is the sum of the fields' normalized edit distances, and an empty field counts as
    missing. Each pair is returned once. A self-join returns pairs of different ids, in one order only.
    """
    is_self_join = probes is reference
    width = chunk_width(max_distance / len(fields))
    side_cols = [[f"{name}_{side}" for name in ("id", *fields)] for side in SIDES]
    output_cols = [*TILE_COLUMNS, *side_cols[0]], side_cols[1]

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        is_probe = rows["_is_probe"].to_numpy(zero_copy_only=False)
        sides = [
            rows.select(cols).filter(is_probe == flag)
            for cols, flag in zip(output_cols, (True, False))
        ]
        if not all(map(len, sides)):
            return
        text_cols = (enumerate(side.columns[-len(fields) :]) for side in sides)
        probe_fields, ref_fields = (
            [_Field.of(*column, width) for column in side] for side in text_cols
        )
        for pair_indices in _search_tile(probe_fields, ref_fields, max_distance):
            left, right = (
                side.take(indices) for side, indices in zip(sides, pair_indices)
            )
            yield pa.record_batch(
                left.columns + right.columns, output_cols[0] + output_cols[1]
            )

    sides = suffix_join_sides(
        *(df.select("_block", "id", *fields) for df in (probes, reference)), "_block"
    )
    replicated = replicate_to_tiles(
        *sides, "_block", tile_rows, is_self_join, TILE_GROWTH
    )
    left, right = (
        df.withColumn("_is_probe", lit(flag))
        for df, flag in zip(replicated, (True, False))
    )
    partitioned = left.unionByName(right, allowMissingColumns=True).repartition(
        get_shuffle_partitions(probes.sparkSession), "_block", *TILE_COLUMNS
    )
    schema = partitioned.select(*output_cols[0], *output_cols[1]).schema
    pairs = partitioned.groupBy("_block", *TILE_COLUMNS).applyInArrow(
        search_tile, schema
    )
    if is_self_join:
        (left_id, right_id), is_diagonal = pair_columns("id"), expr(
            "_tile_row = _tile_column"
        )
        pairs = pairs.where(
            when(is_diagonal, left_id < right_id).otherwise(left_id != right_id)
        )
    return pairs.drop(*TILE_COLUMNS)


@dataclass(frozen=True)
class _Field:
    """An encoded text column, with per-record `lengths` and bigram bitmaps (`sketches`).

    The other arrays have one entry per character: its record's row index (`owners`), the hash of
    the n-gram starting there (`pieces`), and whether that n-gram is a chunk (`is_chunk`).
    """

    lengths: np.ndarray
    sketches: np.ndarray
    owners: np.ndarray
    pieces: np.ndarray
    is_chunk: np.ndarray

    @classmethod
    def of(cls, field_index: int, column: pa.Array, width: int) -> "_Field":
        texts = column.fill_null("").to_numpy(zero_copy_only=False)
        padding = "\0" * width
        code_points = np.frombuffer(
            (padding.join(texts) + padding).encode("utf-32-le"), np.uint32
        )
        lengths = np.fromiter(map(len, texts), np.int32)
        row_indices, offsets = _expand_runs(lengths)
        starts = np.arange(len(row_indices)) + row_indices * width

        def hash_ngrams(size: int) -> np.ndarray:
            digests = np.full(len(starts), field_index << 32, np.uint64)
            for shift in range(size):
                digests = (digests + code_points[shift:][starts]) * _HASH_MULTIPLIER
            return digests

        sketches = np.zeros(len(texts), np.uint64)
        bits = 1 << (hash_ngrams(2) >> 58)
        sketches[lengths > 0] = np.bitwise_or.reduceat(
            bits, np.flatnonzero(offsets == 0)
        )
        return cls(
            lengths,
            sketches,
            row_indices,
            hash_ngrams(width) & ~_ROW_INDEX_MASK,
            offsets % width == 0,
        )

    def least_loss(
        self, rows: np.ndarray, other: "_Field", other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the `fuzzy.least_loss` distance lower bound for the given pairs of rows."""
        a = self.sketches[rows]
        b = other.sketches[other_rows]
        lengths = self.lengths[rows], other.lengths[other_rows]
        unmatched_bits = np.maximum(np.bitwise_count(a & ~b), np.bitwise_count(b & ~a))
        min_edits = np.maximum(
            (unmatched_bits + 1) >> 1, np.abs(lengths[0] - lengths[1])
        )
        return min_edits / np.maximum(np.maximum(*lengths), 1)


def _search_tile(
    probe_fields: Sequence[_Field], ref_fields: Sequence[_Field], max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe and reference row indices of a tile's candidate pairs, batched by probe."""
    ref_count = len(ref_fields[0].lengths)
    index = _sorted_unique(
        np.concatenate([f.pieces | f.owners.astype(np.uint64) for f in ref_fields])
    )
    postings = np.append(
        (index & _ROW_INDEX_MASK).astype(np.int64), np.arange(ref_count)
    )
    lookups = _rarest_chunk_ranges(probe_fields, index, ref_count, max_distance)
    probe_starts = np.flatnonzero(np.diff(lookups[0], prepend=-1))
    batch_ids = lookups[2].cumsum()[probe_starts] // _CANDIDATES_PER_STEP
    for probes, starts, counts in np.split(
        lookups, probe_starts[np.diff(batch_ids, prepend=0) > 0], axis=1
    ):
        range_indices, offsets = _expand_runs(counts)
        probe_rows = probes[range_indices]
        ref_rows = postings[starts[range_indices] + offsets]
        lower_bound = 0
        for probe_field, ref_field in zip(probe_fields, ref_fields):
            lower_bound = lower_bound + probe_field.least_loss(
                probe_rows, ref_field, ref_rows
            )
            candidates = np.flatnonzero(lower_bound <= max_distance)
            probe_rows = probe_rows[candidates]
            ref_rows = ref_rows[candidates]
            lower_bound = lower_bound[candidates]
        if len(probe_rows):
            yield np.divmod(
                _sorted_unique(probe_rows * ref_count + ref_rows), ref_count
            )


def _rarest_chunk_ranges(
    probe_fields: Sequence[_Field],
    index: np.ndarray,
    ref_count: int,
    max_distance: float,
) -> np.ndarray:
    """Return the probe row, start offset and length of each index range to scan.

    A probe whose chunks are too few or too common falls back to a full scan. Its range is the
    `ref_count` positions past the end of the index, which represent all reference records.
    """
    probe_rows = np.concatenate(
        [field.owners[field.is_chunk] for field in probe_fields]
    )
    chunks = np.concatenate([field.pieces[field.is_chunk] for field in probe_fields])
    field_indices, _ = _expand_runs(
        np.array([field.is_chunk.sum() for field in probe_fields])
    )
    chunks, inverse = np.unique(chunks, return_inverse=True)
    starts = index.searchsorted(chunks)[inverse]
    counts = index.searchsorted(chunks | _ROW_INDEX_MASK, "right")[inverse] - starts
    order = np.argsort(probe_rows * (ref_count + 1) + counts)
    probe_rows = probe_rows[order]
    field_indices = field_indices[order]
    starts = starts[order]
    counts = counts[order]

    def min_edit_cost(edited_chunks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.where(
            lengths > 0, edited_chunks / np.maximum(lengths + edited_chunks, 1), 1
        )

    probe_count = len(probe_fields[0].lengths)
    probe_starts = probe_rows.searchsorted(probe_rows)
    prefix_cost = total_cost = 0
    for field_index, field in enumerate(probe_fields):
        in_field = field_indices == field_index
        prefix_counts = in_field.cumsum() - in_field
        prefix_cost += min_edit_cost(
            prefix_counts - prefix_counts[probe_starts], field.lengths[probe_rows]
        )
        total_cost += min_edit_cost(
            np.bincount(probe_rows[in_field], minlength=probe_count), field.lengths
        )
    counts[prefix_cost > max_distance] = 0
    needs_full_scan = (total_cost <= max_distance) | (
        np.bincount(probe_rows, counts, probe_count) >= ref_count
    )
    ranges = np.stack([probe_rows, starts, counts])[
        :, (counts > 0) & ~needs_full_scan[probe_rows]
    ]
    return np.hstack(
        [
            ranges,
            np.broadcast_arrays(np.flatnonzero(needs_full_scan), len(index), ref_count),
        ]
    )


def _expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and offset within that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - (lengths.cumsum() - lengths)[runs]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate; several times faster than `np.unique` when most values are distinct."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
