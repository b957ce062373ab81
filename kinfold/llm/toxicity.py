"""Toxic span detection and document scoring with a word-level conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, octet_length

from kinfold.llm import batches, crf, labelled
from kinfold.llm.boosting import sigmoid
from kinfold.llm.characters import CharacterBatch, build_character_batch
from kinfold.llm.hashing import hash_ngrams, hash_spans
from kinfold.operators.staging import materialize, create_small_table

MAX_TRAINING_ROWS = 4000
MAX_TRAINING_BYTES = 8 * 2**20

# Prefix lengths and suffix length used as features, in addition to the whole word.
_BEGINNINGS, _ENDING = (3, 4, 5, 6), 3
_TAG_THRESHOLD = 0.5
# Marginals below this threshold are not summed, so length alone cannot make a document toxic.
_COUNT_THRESHOLD = 0.05
# A feature indicates toxicity only if it is this many times more likely in toxic documents.
_MARKER_RATIO = 20
_SUMMARIES, _NEWTON_STEPS, _RIDGE = 4, 25, 0.1


class Tagger(NamedTuple):
    """A fitted linear-chain CRF whose weights align with the sorted hashes in `features`."""

    features: np.ndarray
    chain: crf.LinearChainCrf


class ToxicityModel(NamedTuple):
    """A tagger and the logistic regression weights that score `_summarize_marginals` output."""

    tagger: Tagger
    weights: np.ndarray


class _WordFeatures(NamedTuple):
    """Vocabulary and document indices per token, and feature hashes per distinct word."""

    numbers: np.ndarray
    features: np.ndarray
    documents: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a word-level toxicity model on `docs` (doc_id, text) and `labels` (doc_id, label).

    If `labels` has a `spans` column of (start, stop) character offsets, words that start inside a
    span are labelled toxic. Otherwise, word labels are inferred from the words that distinguish
    toxic documents. The tagger is fitted on whole texts, capped at `max_rows` and `max_bytes`, with
    half of each limit per class. Labels that are null or match no document are ignored, and each
    document counts once. With no labels, the model tags no spans and scores every text 0.5.
    """
    input_labels = labels.select("doc_id", "label", *({"spans"} & set(labels.columns)))
    valid_labels = materialize(labelled.get_valid_labels(docs, input_labels))
    clean, toxic = (
        labelled.sample_by_hash(valid_labels.where(col("label") == y), max_rows // 2)
        for y in (0, 1)
    )
    sample = materialize(labelled.attach_texts(clean.union(toxic), docs))
    remaining_bytes = [max_bytes // 2] * 2
    selected_ids = []
    sizes = sample.select(
        "doc_id", col("label").cast("int"), octet_length("text")
    ).dropna()
    for doc_id, label, size in labelled.sample_by_hash(sizes, max_rows).collect():
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append([doc_id])
    training_ids = create_small_table(
        docs.sparkSession, selected_ids, sample.select("doc_id").schema
    )
    examples = (
        sample.join(broadcast(training_ids), "doc_id").toArrow().sort_by("doc_id")
    )
    return fit_examples(
        examples, toxic_share=valid_labels.agg(avg("label")).first()[0] or 0
    )


def fit_examples(examples: pa.Table, toxic_share: float) -> ToxicityModel:
    """Fit the model on sampled examples. `toxic_share` is the toxic label rate before sampling.

    The document-level classifier is trained on out-of-fold predictions: each of two folds is tagged
    by a tagger fitted only on the other.
    """
    folds = [examples.take(np.arange(start, len(examples), 2)) for start in (0, 1)]
    summaries = [np.zeros((0, _SUMMARIES))]
    for holdout_fold, train_fold in zip(folds, folds[::-1]):
        tagger = _fit_tagger(train_fold)
        for batch in batches.slice_batches(holdout_fold.to_batches(), "text"):
            chars = build_character_batch(batch["text"])
            summaries.append(_summarize_marginals(chars, _marginals(chars, tagger)))
    labels = pa.concat_tables(folds)["label"].to_numpy().astype(np.intp)
    sample_weights = (
        np.array([1 - toxic_share, toxic_share])[labels] / np.bincount(labels)[labels]
    )
    weights = _fit_logistic_regression(
        np.vstack(summaries), labels, sample_weights * len(labels)
    )
    return ToxicityModel(_fit_tagger(examples), weights)


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` and `toxic_spans` (zero-based character offsets into `text`) to each row.

    The score is the probability that the text is toxic. Each row is scored independently on its
    full text; a null or empty text scores the same as one with no toxic words. Input columns with
    the same names as the added columns are replaced.
    """
    schema = f"score double, toxic_spans {batches.SPANS_SCHEMA}"
    return batches.with_computed_columns(
        docs, "text", lambda texts: tag_texts(texts, model), schema
    )


def tag_texts(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, pa.Array]:
    """Compute the scores and spans of `tag_toxicity` for one batch of texts."""
    chars = build_character_batch(texts)
    marginals = _marginals(chars, model.tagger)
    run_starts, run_stops = batches.find_runs(
        marginals >= _TAG_THRESHOLD, chars.word_offsets()
    )
    spans = batches.to_span_array(
        chars.starts[run_starts], chars.stops[run_stops - 1], chars.offsets
    )
    return sigmoid(_summarize_marginals(chars, marginals) @ model.weights), spans


def _fit_tagger(examples: pa.Table) -> Tagger:
    words, tags = _featurize_examples(examples)
    feature_ids, features = pd.factorize(words.features.ravel(), sort=True, size_hint=1)
    feature_ids = feature_ids.astype(np.int32).reshape(words.features.shape)
    if "spans" not in examples.column_names:
        tags = _infer_word_labels(words, feature_ids, examples["label"].to_numpy() == 1)
    if not tags.any():
        return Tagger(
            np.zeros(1, np.uint64),
            crf.LinearChainCrf(-np.inf, np.zeros(1), np.zeros((2, 2))),
        )
    is_doc_start = batches.is_run_start(words.documents)
    return Tagger(features, crf.fit_crf(feature_ids[words.numbers], tags, is_doc_start))


def _marginals(chars: CharacterBatch, tagger: Tagger) -> np.ndarray:
    """Return the marginal probability that each word is toxic."""
    words = _featurize_words(chars)
    crf_model = tagger.chain
    features, feature_ids = np.unique(words.features, return_inverse=True)
    weight_idx = np.searchsorted(tagger.features, features).clip(
        max=len(tagger.features) - 1
    )
    weights = crf_model.weights[weight_idx] * (tagger.features[weight_idx] == features)
    log_odds = (crf_model.bias + weights[feature_ids].sum(axis=1))[words.numbers]
    return crf.compute_marginals(
        log_odds, batches.is_run_start(words.documents), crf_model.transitions
    )


def _summarize_marginals(chars: CharacterBatch, marginals: np.ndarray) -> np.ndarray:
    """Aggregate word marginals into document-level features.

    The columns are an intercept, the maximum marginal, and log1p of the expected count and
    percentage of toxic words.
    """
    word_counts = np.diff(chars.word_offsets())
    doc_idx = batches.owners(chars.word_offsets())
    expected = np.bincount(
        doc_idx, marginals * (marginals >= _COUNT_THRESHOLD), len(word_counts)
    )
    max_marginals = np.zeros(len(word_counts))
    np.maximum.at(max_marginals, doc_idx, marginals)
    log_features = np.log1p([expected, 100 * expected / np.maximum(word_counts, 1)])
    return np.column_stack([np.ones(len(word_counts)), max_marginals, *log_features])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + _RIDGE * weights
        )
        hessian = features.T * (sample_weights * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
    return weights


def _featurize_words(chars: CharacterBatch) -> _WordFeatures:
    word_ids, hashes = pd.factorize(hash_spans(chars.folded, chars.starts, chars.stops))
    first_occurrences = np.flatnonzero(
        batches.is_run_start(np.maximum.accumulate(word_ids))
    )
    starts = chars.starts[first_occurrences]
    stops = chars.stops[first_occurrences]
    affix_spans = [
        (starts, np.minimum(starts + length, stops)) for length in _BEGINNINGS
    ]
    affix_spans.append((np.maximum(stops - _ENDING, starts), stops))
    features = np.column_stack(
        [hashes, *(hash_spans(chars.folded, *span) for span in affix_spans)]
    )
    features += np.arange(features.shape[1], dtype=np.uint64)
    return _WordFeatures(word_ids, features, batches.owners(chars.word_offsets()))


def _featurize_examples(examples: pa.Table) -> tuple[_WordFeatures, np.ndarray]:
    """Featurize the examples in batches and flag the words that start inside a labelled span."""
    words = _featurize_words(build_character_batch(pa.array([], pa.string())))
    tags = np.zeros(0, bool)
    doc_offset = 0
    for batch in batches.slice_batches(examples.to_batches(), "text"):
        chars = build_character_batch(batch["text"])
        batch_words = _featurize_words(chars)
        features = np.vstack([words.features, batch_words.features])
        word_ids, _ = pd.factorize(features[:, 0])
        words = _WordFeatures(
            np.append(
                words.numbers, word_ids[len(words.features) + batch_words.numbers]
            ),
            features[batches.is_run_start(np.maximum.accumulate(word_ids))],
            np.append(words.documents, doc_offset + batch_words.documents),
        )
        spans = batch["spans"].to_pylist() if "spans" in batch.column_names else []
        tags = np.append(tags, _in_spans(chars, spans))
        doc_offset = doc_offset + len(batch)
    return words, tags


def _in_spans(chars: CharacterBatch, spans: list) -> np.ndarray:
    in_span = np.zeros(len(chars.codes), bool)
    for doc_spans, doc_mask in zip(spans, np.split(in_span, chars.offsets[1:])):
        for span in doc_spans or ():
            doc_mask[span["start"] : span["stop"]] = True
    return in_span[chars.starts]


def _infer_word_labels(
    words: _WordFeatures, feature_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Tag the words in toxic documents that have a feature significantly associated with toxicity.

    Significance is measured by a likelihood ratio, corrected for the number of features. Each word
    counts once per document, and documents that mostly duplicate earlier ones are not counted. A
    feature must occur in at least two toxic documents.
    """
    num_features = feature_ids.max(initial=-1) + 1
    features_per_word = feature_ids.shape[1]
    in_novel_doc = _is_novel_document(words, len(is_toxic))[words.documents]
    doc_word_keys = np.sort(
        (words.documents * len(feature_ids) + words.numbers)[in_novel_doc]
    )
    doc_idx, word_ids = np.divmod(
        doc_word_keys[batches.is_run_start(doc_word_keys)], max(len(feature_ids), 1)
    )
    in_toxic_doc = is_toxic[doc_idx]
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return np.zeros(len(words.numbers), bool)
    doc_freqs = (
        np.bincount(word_ids[mask], minlength=len(feature_ids))
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    toxic_counts, clean_counts = (
        np.bincount(
            feature_ids.ravel(), np.repeat(freqs, features_per_word), num_features
        )
        for freqs in doc_freqs
    )
    toxic_share = in_toxic_doc.mean()
    log_likelihood_ratio = np.zeros(num_features)
    for observed, prior in (
        (toxic_counts, toxic_share),
        (clean_counts, 1 - toxic_share),
    ):
        expected = prior * (toxic_counts + clean_counts)
        log_likelihood_ratio[observed > 0] += observed[observed > 0] * np.log(
            observed[observed > 0] / expected[observed > 0]
        )
    is_marker = (
        toxic_counts / toxic_share > _MARKER_RATIO * clean_counts / (1 - toxic_share)
    ) & (log_likelihood_ratio > np.log(num_features))
    pair_idx, feature_col = (
        is_marker[feature_ids][word_ids] & in_toxic_doc[:, None]
    ).nonzero()
    doc_feature_keys = np.unique(
        doc_idx[pair_idx] * num_features + feature_ids[word_ids[pair_idx], feature_col]
    )
    is_marker &= (
        np.bincount(doc_feature_keys % num_features, minlength=num_features) > 1
    )
    return is_marker[feature_ids].any(axis=1)[words.numbers] & is_toxic[words.documents]


def _is_novel_document(words: _WordFeatures, num_docs: int) -> np.ndarray:
    """Return whether most of each document's word trigrams are absent from earlier documents."""
    trigrams = hash_ngrams(words.features[words.numbers, 0], 3)
    order = np.argsort(trigrams, kind="stable")
    doc_idx = words.documents[order]
    is_first = batches.is_run_start(trigrams[order])
    is_novel = doc_idx == doc_idx[is_first][np.cumsum(is_first, dtype=np.int32) - 1]
    novel_counts = np.bincount(doc_idx[is_novel], minlength=num_docs)
    return 2 * novel_counts > np.bincount(words.documents, minlength=num_docs)
