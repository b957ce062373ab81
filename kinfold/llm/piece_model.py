"""Load a SentencePiece BPE model and build the lookup tables used for encoding."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np

# Piece types and protobuf field numbers of the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"
NO_MERGE_SCORE = float("-inf")


class PieceModel(NamedTuple):
    """A vocabulary and its derived lookup tables, with the space marker stored as a plain space.

    `histories` maps each piece to the merges that build it, as (next merge score, first part,
    last part). `moves` and `longest_match` form an Aho-Corasick automaton over the bytes of the
    pieces, and `shorter_match` maps each piece to its longest proper suffix that is also a piece.
    `joins` marks the byte pairs that are adjacent in at least one piece.
    """

    surfaces: list[bytes]
    types: np.ndarray
    adds_space: bool
    scores: dict[bytes, float]
    histories: dict[int, list[tuple[float, bytes, bytes]]]
    byte_pieces: np.ndarray
    lengths: np.ndarray
    moves: np.ndarray
    longest_match: np.ndarray
    shorter_match: np.ndarray
    joins: np.ndarray


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a BPE model with byte fallback and no normalization. Raise ValueError for any other."""
    model = _fields(Path(path).read_bytes())
    trainer, normalizer, denormalizer = (
        _parse_settings(b"".join(model[field]))
        for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    pieces = [_parse_settings(piece) for piece in model[_PIECES]]
    types = np.array([piece.get(_TYPE, NORMAL) for piece in pieces], np.uint8)
    if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer.get(_BYTE_FALLBACK):
        raise ValueError(f"{path} is not a BPE model with byte fallback")
    if (
        any(spec.get(_CHARACTER_MAP) for spec in (normalizer, denormalizer))
        or normalizer.get(_SQUEEZE_SPACES, True)
        or not normalizer.get(_ESCAPE_SPACES, True)
        or trainer.get(_SPACE_AS_SUFFIX)
        or not np.isin(types, (NORMAL, UNKNOWN, CONTROL, BYTE)).all()
    ):
        raise ValueError(
            f"{path} rewrites its input or has user-defined or unused pieces"
        )

    surfaces = []
    scores = {}
    byte_pieces = np.zeros(256, np.int32)
    for piece_id, (piece, piece_type) in enumerate(zip(pieces, types.tolist())):
        if piece_type == NORMAL:
            surfaces.append(piece[_TEXT].replace(SPACE_MARK.encode(), b" "))
            (scores[surfaces[-1]],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
        elif piece_type == BYTE:
            surfaces.append(bytes([int(piece[_TEXT].strip(b"<>"), 16)]))
            byte_pieces[surfaces[-1][0]] = piece_id
        else:
            unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            surfaces.append(unknown_surface if piece_type == UNKNOWN else b"")
    histories = {
        piece_id: history
        for piece_id in np.flatnonzero(types == NORMAL).tolist()
        if (history := _merge_history(surfaces[piece_id], scores))
    }
    return PieceModel(
        surfaces,
        types,
        bool(normalizer.get(_DUMMY_PREFIX, True)),
        scores,
        histories,
        byte_pieces,
        np.array([len(surface) for surface in surfaces]),
        *_build_automaton(
            {piece_id: surfaces[piece_id] for piece_id in histories}, len(surfaces)
        ),
    )


def _merge_history(
    piece: bytes, scores: dict[bytes, float]
) -> list[tuple[float, bytes, bytes]]:
    """Return a piece's BPE merges (best score first, leftmost on ties), or [] if unreachable."""
    parts = [character.encode() for character in piece.decode()]
    history = []
    while len(parts) > 1:
        pair_scores = [
            scores.get(left + right, NO_MERGE_SCORE) for left, right in pairwise(parts)
        ]
        if (best_score := max(pair_scores)) == NO_MERGE_SCORE:
            return []
        history.append((best_score, parts[0], parts[-1]))
        index = pair_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [*history, (NO_MERGE_SCORE, piece, piece)]


def _build_automaton(
    pieces: dict[int, bytes], vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Build the last four `PieceModel` tables. States are prefixes, linked breadth-first."""
    prefixes = {
        piece[:end] for piece in pieces.values() for end in range(len(piece) + 1)
    }
    states = {prefix: state for state, prefix in enumerate(sorted(prefixes))}
    depths, parents, labels = np.array(
        [(len(prefix), states[prefix[:-1]], sum(prefix[-1:])) for prefix in states]
    ).T
    terminal_states = [states[piece] for piece in pieces.values()]
    transitions = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    failure_links = np.zeros(len(states), np.intp)
    longest = np.full(len(states), -1)
    longest[terminal_states] = list(pieces)
    for depth in range(1, depths.max() + 1):
        level = np.flatnonzero(depths == depth)
        failure_links[level] = transitions[parents[level], labels[level]]
        transitions[parents[level], labels[level]] = level
        transitions[level] = transitions[failure_links[level]]
        longest[level] = np.where(
            longest[level] < 0, longest[failure_links[level]], longest[level]
        )
    shorter = np.full(vocab_size, -1)
    joins = np.zeros((256, 256), bool)
    shorter[list(pieces)] = longest[failure_links[terminal_states]]
    joins[labels[parents[depths > 1]], labels[depths > 1]] = True
    return transitions, longest, shorter, joins


def _parse_settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, stream = defaultdict(list), iter(message)
    while tag := _read_varint(stream):
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        else:
            size = {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            fields[field_number].append(
                bytes(byte for _, byte in zip(range(size), stream))
            )
    return fields


def _read_varint(stream: Iterator[int]) -> int:
    value = 0
    for index, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            break
    return value
