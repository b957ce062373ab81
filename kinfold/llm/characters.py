"""Represent texts as flat code point arrays with character classes and word boundaries."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinfold.llm.batches import lengths_to_offsets, find_runs

CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "sentence_end",
    "punctuation",
    "symbol",
)

# Code points beyond the Basic Multilingual Plane (mostly emoji) clip to U+FFFF, classed as a symbol.
_BMP_SIZE = 2**16


def _classify_char(character: str) -> str:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return "upper" if character.isupper() else "lower"
    if character.isdigit():
        return "digit"
    if character.isspace():
        return "line_break" if character == "\n" else "space"
    if character in ".?。？":
        return "sentence_end"
    return "punctuation" if character in ",;:'\"()-–—‘’“”«»，、" else "symbol"


_CHAR_CLASS_TABLE = np.array(
    [CHAR_CLASSES.index(_classify_char(chr(code))) for code in range(_BMP_SIZE)],
    np.uint8,
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(_BMP_SIZE)], np.uint16
)
_LOWERCASE_TABLE[_CHAR_CLASS_TABLE > CHAR_CLASSES.index("digit")] = 0


class CharacterBatch(NamedTuple):
    """Concatenated texts delimited by `offsets`. `starts` and `stops` bound alphanumeric words."""

    codes: np.ndarray
    offsets: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def kinds(self) -> np.ndarray:
        """Return each character's class as an index into `CHAR_CLASSES`."""
        return _CHAR_CLASS_TABLE.take(self.codes, mode="clip")

    def word_offsets(self) -> np.ndarray:
        """Return the text boundaries as word offsets."""
        return np.searchsorted(self.starts, self.offsets)


def build_character_batch(texts: pa.Array) -> CharacterBatch:
    """Flatten texts, treating nulls as empty. `folded` is lowercase in words and 0 elsewhere."""
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) for text in strings])
    folded = _LOWERCASE_TABLE.take(code_points, mode="clip")
    return CharacterBatch(code_points, offsets, folded, *find_runs(folded > 0, offsets))
