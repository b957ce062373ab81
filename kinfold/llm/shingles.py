"""Compute sets of word shingles from texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kinfold.llm.batches import flatten_bytes, is_run_start, find_runs
from kinfold.llm.hashing import hash_ngrams, hash_spans


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    `shingle_size` words forms a single shingle. Null or blank text yields an empty array.
    """
    data, offsets = flatten_bytes(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, stops = find_runs(~is_space, offsets)
    word_hashes = hash_spans(
        data + is_upper * np.uint8(ord("a") - ord("A")), starts, stops
    )
    shingles = hash_ngrams(word_hashes, shingle_size)
    for first, end in pairwise(np.searchsorted(starts, offsets).tolist()):
        if end - first >= shingle_size:
            doc_shingles = np.sort(shingles[first : end - shingle_size + 1])
            yield doc_shingles[is_run_start(doc_shingles)]
        else:
            yield hash_ngrams(word_hashes[first:end], max(end - first, 1))
