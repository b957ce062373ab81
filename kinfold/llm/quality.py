"""Score document quality with boosted trees trained on full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.llm import batches, labelled
from kinfold.llm.boosting import BoostingConfig, TreeEnsemble, fit_boosted_trees
from kinfold.llm.characters import CHAR_CLASSES, build_character_batch
from kinfold.llm.hashing import hash_ngrams, hash_spans

STATISTICS = (
    "characters",
    "words",
    "lines",
    *(f"{char_class}_share" for char_class in CHAR_CLASSES),
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "capitalized_word_share",
    "words_per_line",
    "short_line_share",
    "sentence_line_share",
    *(
        f"{metric}_{unit}_share"
        for unit in ("word", "triple", "line")
        for metric in ("repeated", "top")
    ),
)

MAX_TRAINING_ROWS = 50_000

_SHORT_WORD = 3
_LONG_WORD = 20
_SHORT_LINE_WORDS = 4


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train a quality classifier on `docs` (doc_id, text) and `labels` (doc_id, label).

    The trees are fitted on the statistics of at most `max_rows` labelled documents. Null labels and
    labels with no matching document are ignored, and each document counts once. With no labels,
    every score is 0.5.
    """
    sample_df = labelled.sample_by_hash(
        labelled.get_valid_labels(docs, labels.select("doc_id", "label")), max_rows
    )
    features_df = with_statistics(labelled.attach_texts(sample_df, docs)).drop("text")
    table = features_df.toArrow().sort_by("doc_id")
    features = batches.flatten_lists(table["statistics"])[0].reshape(
        len(table), len(STATISTICS)
    )
    return fit_boosted_trees(features, table["label"].to_numpy(), config)


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add a `score` column with the probability that each row's `text` is high quality.

    Rows are scored independently on their full text, and null text is treated as empty. An
    existing `score` column is overwritten.
    """
    return batches.with_computed_columns(
        docs,
        "text",
        lambda texts: [model.probabilities(statistics(texts))],
        "score double",
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` array column computed from `text`, in the order of `STATISTICS`."""

    def compute_statistics(texts: pa.Array) -> list[pa.Array]:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return [batches.to_list_array(statistics(texts).ravel(), offsets)]

    return batches.with_computed_columns(
        docs, "text", compute_statistics, "statistics array<double>"
    )


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of language-agnostic `STATISTICS` per text. A zero denominator gives 0."""
    chars = build_character_batch(texts)
    char_classes = chars.kinds()
    word_offsets = chars.word_offsets()
    word_lengths = chars.stops - chars.starts
    line_starts, line_stops = batches.find_runs(
        char_classes != CHAR_CLASSES.index("line_break"), chars.offsets
    )
    line_offsets = np.searchsorted(line_starts, chars.offsets)
    first_words, last_words = np.searchsorted(chars.starts, [line_starts, line_stops])
    word_hashes = hash_spans(chars.folded, chars.starts, chars.stops)
    prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
    return np.column_stack(
        [
            *(
                np.diff(offsets)
                for offsets in (chars.offsets, word_offsets, line_offsets)
            ),
            *(
                _segment_means(char_classes == class_id, chars.offsets)
                for class_id in range(len(CHAR_CLASSES))
            ),
            _segment_means(word_lengths, word_offsets),
            _segment_means(word_lengths <= _SHORT_WORD, word_offsets),
            _segment_means(word_lengths >= _LONG_WORD, word_offsets),
            _segment_means(
                char_classes[chars.starts] == CHAR_CLASSES.index("upper"), word_offsets
            ),
            _segment_means(last_words - first_words, line_offsets),
            _segment_means(last_words - first_words <= _SHORT_LINE_WORDS, line_offsets),
            _segment_means(
                char_classes[line_stops - 1] == CHAR_CLASSES.index("sentence_end"),
                line_offsets,
            ),
            *_repetition_ratios(word_hashes, word_offsets),
            *_repetition_ratios(*_trigram_hashes(word_hashes, word_offsets)),
            *_repetition_ratios(
                prefix_sums[last_words] - prefix_sums[first_words], line_offsets
            ),
        ]
    )


def _trigram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(offsets) - 2, 0)
    valid_starts = batches.concat_ranges(offsets[:-1], counts)
    return hash_ngrams(word_hashes, 3)[valid_starts], batches.lengths_to_offsets(counts)


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    means = np.zeros(len(offsets) - 1)
    nonempty = np.flatnonzero(counts)
    means[nonempty] = (
        np.add.reduceat(values, offsets[nonempty], dtype=np.int32) / counts[nonempty]
    )
    return means


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text fractions of items that repeat any earlier item and the most frequent one."""
    row_ids = batches.owners(offsets)
    row_bits = len(offsets).bit_length()
    keys = np.sort(row_ids.astype(np.uint64) << (64 - row_bits) | hashes >> row_bits)
    is_first = batches.is_run_start(keys)
    run_starts = np.flatnonzero(is_first)
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_repeats, row_ids[run_starts], np.diff(run_starts, append=len(keys)) - 1
    )
    return _segment_means(~is_first, offsets), max_repeats / np.maximum(
        np.diff(offsets), 1
    )
