"""SentencePiece encoding (using a prefix table) and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded in
isolation, yields that same pair. So exactly one of the pieces ending at a position is compatible
with the last piece of the preceding prefix. The encoder stores the last piece of every prefix,
then backtracks to recover the ids (van Antwerpen and Neubeck, "So many tokens, so little time",
2024). No merges are applied to the text, and encoding runs in linear time.
"""

import re
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kinfold.llm import batches
from kinfold.llm.piece_model import (
    CONTROL,
    NO_MERGE_SCORE,
    NORMAL,
    SPACE_MARK,
    PieceModel,
)

_BATCH_BYTES = 2**21
# Chunks up to this length are vectorized, one byte per step. Longer ones are scanned individually.
_SHORT_CHUNK = 64
# Number of slots in the compatibility cache (a prime).
_CACHE_SLOTS = 2_097_143
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encodes and decodes columns, exactly matching the sentencepiece library for a given model.

    Rows are processed independently and without truncation. Null text encodes to an empty id list,
    and null ids decode to an empty string. Existing columns with the output names are overwritten.
    """

    def __init__(self, spark: SparkSession, model: PieceModel):
        self._tables = spark.sparkContext.broadcast(tuple(model))
        self._encoder = None

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text` into an `ids` column, without BOS or EOS tokens."""
        return batches.with_computed_columns(
            docs,
            "text",
            lambda texts: [self._ids(texts)],
            "ids array<int>",
            _BATCH_BYTES,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `ids` into a `decoded` column. Out-of-vocabulary ids raise an error."""
        schema = "decoded string"
        return batches.with_computed_columns(
            df, "ids", lambda ids: [self._texts(ids)], schema
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply `encode` and then `decode` in a single pass."""

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            return [ids := self._ids(texts), self._texts(ids)]

        schema = "ids array<int>, decoded string"
        return batches.with_computed_columns(
            docs, "text", encode_and_decode, schema, _BATCH_BYTES
        )

    def _ids(self, texts: pa.Array) -> pa.Array:
        self._encoder = self._encoder or PrefixEncoder(PieceModel(*self._tables.value))
        return self._encoder.encode(texts)

    def _texts(self, ids: pa.Array) -> pa.Array:
        return decode_ids(ids, PieceModel(*self._tables.value))


class PrefixEncoder:
    """Encodes batches of texts, using a fixed-size cache of compatibility results."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._memo = np.full(_CACHE_SLOTS, -1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Texts are split at byte pairs that occur in no piece, and duplicate chunks are encoded once.
        """
        data, offsets = batches.flatten_bytes(self._normalized(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._model.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        raw_chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        chunks = raw_chunks.dictionary_encode()
        unique_data, unique_offsets = batches.flatten_bytes(chunks.dictionary)
        encoded = self._read_backwards(
            self._last_pieces(unique_data, unique_offsets), unique_offsets
        )
        ids = encoded.take(chunks.indices)
        return batches.to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.binary_join_element_wise(" " * self._model.adds_space, texts, "")
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _last_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the prefix table for all chunks, using byte fallback where no piece ends."""
        model, sizes = self._model, np.diff(offsets)
        last_piece = model.byte_pieces[data]
        for chunk in np.flatnonzero(sizes > _SHORT_CHUNK):
            span = slice(offsets[chunk], offsets[chunk + 1])
            self._walk(data[span].tobytes(), memoryview(last_piece[span]))
        starts = offsets[:-1][sizes <= _SHORT_CHUNK]
        sizes = sizes[sizes <= _SHORT_CHUNK]
        states = np.zeros(len(starts), np.intp)
        for prefix_len in range(1, sizes.max(initial=0) + 1):
            active = np.flatnonzero(sizes >= prefix_len)
            starts, sizes = starts[active], sizes[active]
            ends = starts + prefix_len - 1
            states = model.moves[states[active], data[ends]]
            pieces = model.longest_match[states]
            while len(matched := np.flatnonzero(pieces >= 0)):
                ends, pieces = ends[matched], pieces[matched]
                lengths = model.lengths[pieces]
                is_valid = lengths == prefix_len
                to_check = np.flatnonzero(lengths < prefix_len)
                is_valid[to_check] = self._are_compatible(
                    last_piece[(ends - lengths)[to_check]], pieces[to_check]
                )
                last_piece[ends.compress(is_valid)] = pieces.compress(is_valid)
                pieces = np.where(is_valid, -1, model.shorter_match[pieces])
        return last_piece

    def _walk(self, chunk: bytes, last_piece: memoryview) -> None:
        """Fill the prefix table of one long chunk in place."""
        model, state = self._model, 0
        transitions, longest, shorter, lengths = map(
            memoryview,
            (model.moves, model.longest_match, model.shorter_match, model.lengths),
        )
        cached_is_compatible = lru_cache(2**16)(partial(is_compatible, model))
        for end, byte in enumerate(chunk):
            state = transitions[state, byte]
            piece = longest[state]
            while piece >= 0:
                if lengths[piece] > end or cached_is_compatible(
                    last_piece[end - lengths[piece]], piece
                ):
                    last_piece[end] = piece
                    break
                piece = shorter[piece]

    def _are_compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Batched `is_compatible`. Cache entries pack the pair key, with the result in bit 0."""
        vocab_size = len(self._model.surfaces)
        pair_keys = left_ids.astype(np.int64) * vocab_size + right_ids
        entries = self._memo[pair_keys % _CACHE_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            results = [
                is_compatible(self._model, *divmod(key, vocab_size))
                for key in new_keys.tolist()
            ]
            self._memo[new_keys % _CACHE_SLOTS] = new_entries = 2 * new_keys + results
            entries[cache_misses] = new_entries[inverse]
        return entries & 1

    def _read_backwards(
        self, last_piece: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Recover each chunk's token ids by backtracking through the prefix table."""
        is_end = np.zeros(len(last_piece), bool)
        lengths = self._model.lengths[last_piece]
        starts, ends = offsets[:-1], offsets[1:] - 1
        for _ in range(_SHORT_CHUNK):
            is_end[ends] = True
            ends = ends - lengths[ends]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        for start, end in zip(starts, ends):
            while end >= start:
                is_end[end] = True
                end -= lengths[end]
        return batches.to_list_array(
            last_piece.compress(is_end), batches.lengths_to_offsets(is_end)[offsets]
        )


def is_compatible(model: PieceModel, left: int, right: int) -> bool:
    """Return whether two adjacent pieces are both built before any merge crosses their boundary."""
    if left not in model.histories:
        return True
    left_merges = iter(model.histories[left])
    right_merges = iter(model.histories[right])
    (left_score, _, left_suffix), (right_score, right_prefix, _) = next(
        left_merges
    ), next(right_merges)
    while True:
        boundary_score = model.scores.get(left_suffix + right_prefix, NO_MERGE_SCORE)
        if boundary_score > left_score and boundary_score >= right_score:
            return False
        if left_score == right_score == NO_MERGE_SCORE:
            return True
        if left_score >= right_score:
            left_score, _, left_suffix = next(left_merges)
        else:
            right_score, right_prefix, _ = next(right_merges)


def decode_ids(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of ids to text, replacing every invalid UTF-8 byte with U+FFFD."""
    ids, offsets = batches.flatten_lists(id_lists)
    data, byte_offsets = batches.flatten_bytes(
        pa.array(model.surfaces, pa.large_binary()).take(ids)
    )
    types, texts = model.types[ids], []
    for first, end in pairwise(offsets.tolist()):
        # Control pieces have no text, but a multi-byte character cannot span one.
        boundaries = byte_offsets[
            [first, *(first + np.flatnonzero(types[first:end] == CONTROL)), end]
        ]
        text = "".join(
            _decode_utf8(data[start:stop].tobytes())
            for start, stop in pairwise(boundaries)
        )
        if (
            model.adds_space
            and text
            and types[batches.row_indices_at(boundaries[0], byte_offsets)] == NORMAL
        ):
            text = text.removeprefix(" ")
        texts.append(text)
    return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
