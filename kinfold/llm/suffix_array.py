"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Only the suffixes
at sampled positions are fully ranked. For any two positions, some common offset below `PERIOD`
puts both in the sample, so two suffixes that match up to that offset are ordered by a single rank
comparison, however long their common prefix is. Suffixes can then be sorted one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from kinfold.llm.batches import is_run_start, lengths_to_offsets, concat_ranges
from kinfold.llm.hashing import sliding_byte_view

PERIOD = 64
# A minimal set of residues whose pairwise differences cover every residue modulo the period.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 2**16
_SPLITTER_SAMPLE = 64


def _build_cover_offsets() -> np.ndarray:
    """Return, for each pair of residues, the smallest offset that puts both in the cover."""
    residues = np.arange(PERIOD)
    in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
    return (in_cover[:, None] & in_cover[None, :]).argmax(axis=2).ravel()


_COVER_OFFSETS = _build_cover_offsets()


class SuffixSorter:
    """Sorts the suffixes of a byte array. A suffix precedes any longer one that starts with it."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._eights = sliding_byte_view(np.pad(data, (0, PERIOD)), ">u8")
        self._heads = sliding_byte_view(data, f"S{PERIOD}")
        self._ranks = self._rank_cover_sample()

    def buckets(
        self, suffixes: np.ndarray, max_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `suffixes` in consecutive buckets of at most `max_size`."""
        stack = [suffixes] if len(suffixes) else []
        while stack:
            bucket = stack.pop()
            if len(bucket) <= max_size:
                yield self._sorted(bucket)
            else:
                sample = self._sorted(bucket[:: len(bucket) // _SPLITTER_SAMPLE + 1])
                is_lower = self._precede(bucket, sample[len(sample) // 2])
                stack += [bucket.compress(~is_lower), bucket.compress(is_lower)]

    def _rank_cover_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only visits sampled positions."""
        sample = (np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        tied, is_group_start = self._by_head(sample[sample < self._size])
        ranks = np.zeros(self._size + PERIOD, np.int32)
        ranks[self._size :] = -1 - np.arange(PERIOD)
        indices = np.arange(len(tied))
        prefix_length = PERIOD
        while len(tied):
            group_ranks = np.maximum.accumulate(indices * is_group_start)
            ranks[tied] = group_ranks
            unresolved = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            tied = tied[unresolved]
            indices = indices[unresolved]
            shifted = tied + prefix_length
            next_ranks = np.where(
                shifted < self._size, ranks.take(shifted, mode="clip"), -1 - tied
            )
            keys = (group_ranks[unresolved] << 32) + next_ranks
            order = np.argsort(keys, kind="stable")
            tied = tied[order]
            is_group_start = is_run_start(keys[order])
            prefix_length = 2 * prefix_length
        return ranks

    def _by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first `PERIOD` bytes, and a mask of group starts."""
        presorted = suffixes[np.argsort(self._eights[suffixes].astype(np.uint64))]
        prefixes = self._heads[presorted]
        order = np.argsort(prefixes, kind="stable")
        return presorted[order], is_run_start(prefixes.take(order))

    def _sorted(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by prefix, then break ties by rank with a quicksort vectorized across groups."""
        order, is_group_start = self._by_head(bucket)
        starts = np.flatnonzero(is_group_start)
        sizes = np.diff(starts, append=len(order))
        while len(unsorted := np.flatnonzero(sizes > 1)):
            starts, sizes = starts[unsorted], sizes[unsorted]
            pivots = order[starts + sizes // 2]
            order[starts + sizes // 2] = order[starts]
            num_non_pivots = sizes - 1
            indices = concat_ranges(starts + 1, num_non_pivots)
            bounds = lengths_to_offsets(num_non_pivots)
            tied = order[indices]
            is_lower = self._ranks_precede(tied, np.repeat(pivots, num_non_pivots))
            num_lower = np.diff(lengths_to_offsets(is_lower)[bounds])
            order[concat_ranges(starts, num_lower)] = tied.compress(is_lower)
            order[starts + num_lower] = pivots
            order[concat_ranges(starts + num_lower + 1, num_non_pivots - num_lower)] = (
                tied.compress(~is_lower)
            )
            starts = np.concatenate([starts, starts + num_lower + 1])
            sizes = np.concatenate([num_lower, num_non_pivots - num_lower])
        return order

    def _precede(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        """Return a mask of the suffixes that sort before the splitter."""
        is_lower = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for depth in range(0, PERIOD, 8):
            keys = self._eights[suffixes[tied] + depth]
            splitter_key = self._eights[splitter + depth]
            is_lower[tied] = keys < splitter_key
            tied = tied.compress(keys == splitter_key)
        is_lower[tied] = self._ranks_precede(suffixes[tied], splitter)
        return is_lower

    def _ranks_precede(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Return whether `left` sorts before `right`, given equal `PERIOD`-byte prefixes."""
        offsets = _COVER_OFFSETS[
            (left & (PERIOD - 1)) * PERIOD + (right & (PERIOD - 1))
        ]
        return self._ranks[left + offsets] < self._ranks[right + offsets]


def mark_duplicate_windows(
    data: np.ndarray, window_starts: np.ndarray, length: int
) -> np.ndarray:
    """Mark each position in `window_starts` whose `length` bytes also occur at an earlier one.

    Equal windows are adjacent in the suffix array, and all but the first occurrence are marked.
    """
    is_duplicate = np.zeros(len(data), bool)
    windows = sliding_byte_view(data, f"S{length}")
    carryover = window_starts[:0]
    for bucket in SuffixSorter(data).buckets(window_starts):
        bucket = np.concatenate([carryover, bucket])
        first_occurrences = np.minimum.reduceat(
            bucket, np.flatnonzero(is_run_start(windows[bucket]))
        )
        is_duplicate[bucket] = True
        is_duplicate[first_occurrences] = False
        carryover = first_occurrences[-1:]
    return is_duplicate
