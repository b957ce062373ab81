"""Small synthetic corpora and pure Python reference implementations of the operators."""

import re
import string
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.staging import create_small_table
from tests.support import find_connected_components

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame from a dict or a list of pairs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return create_small_table(spark, rows, "doc_id bigint, text string").repartition(3)


def words(rng: Random, count: int) -> list[str]:
    """Generate `count` synthetic words."""
    syllables = ("ka", "lo", "mi", "né", "ru", "ta", "ße", "vo", "pe", "di", "an", "or")
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of `num_words` synthetic words."""
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 2)] = words(rng, 1)
    return " ".join(tokens)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    """Return the distinct word shingles of a text."""
    tokens = re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE_MAP))
    if len(tokens) < shingle_size:
        return {tuple(tokens)} if tokens else set()
    return set(zip(*(tokens[start:] for start in range(shingle_size))))


def near_duplicates(texts: dict, shingle_size: int, threshold: str) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap >= min_jaccard * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = find_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingle_sets
    ]


def remove_duplicate_substrings(texts: dict, window_size: int) -> dict:
    """Return each document's retained bytes and removed ranges by tracking every window seen."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            retained,
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
        )
    return result
