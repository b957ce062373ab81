"""Vectorized 64-bit hashing of words, shingles and substrings."""

from hashlib import blake2b

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + _GOLDEN
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return overlapping `dtype` values, one per byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each span `data[start:stop]`. Spans may be of any length."""
    starts = starts * data.itemsize
    stops = stops * data.itemsize
    data = data.view(np.uint8)
    uint64_view = sliding_byte_view(data, "<u8")
    lengths = stops - starts
    hashes = lengths.astype(np.uint64) * _GOLDEN
    pending = np.arange(len(starts))
    for offset in range(0, _LONG_SPAN_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for span in pending:
        digest = blake2b(data[starts[span] : stops[span]], digest_size=8).digest()
        hashes[span] = int.from_bytes(digest)
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine each sliding window of `length` hashes into one n-gram hash."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.full(count, length, np.uint64)
    for offset in range(length):
        combined *= _FIRST
        combined += hashes[offset : offset + count]
    return mix64(combined)


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each full sliding window of `length` bytes."""
    window_size = min(length, 8)
    hashes = mix64(sliding_byte_view(data, "<u8") & _LOW_BYTE_MASKS[window_size])
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = hashes[:-step] * (_SECOND + np.uint64(2 * window_size)) + hashes[step:]
        window_size += step
    return hashes[: max(len(data) - length + 1, 0)]
