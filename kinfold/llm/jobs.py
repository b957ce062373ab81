"""Predefined jobs that each apply one corpus operator to a full table in `data_dir`."""

import os
from datetime import datetime
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
)

from kinfold.jobs.shared import NOW
from kinfold.llm import (
    graph_search,
    quality,
    threshold_search,
    toxicity,
    warc,
    warc_writer,
)
from kinfold.llm.html_text import extract_text
from kinfold.llm.jaccard_join import near_duplicates
from kinfold.llm.labelled import is_held_out
from kinfold.llm.mixing import plan_mix
from kinfold.llm.piece_model import load_piece_model
from kinfold.llm.pieces import PieceCodec
from kinfold.llm.substring_dedup import remove_duplicate_substrings
from kinfold.llm.tables import load
from kinfold.operators.staging import materialize
from kinfold.session import get_checkpoint_dir

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
MIN_REPEAT_BYTES = 100
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Write the pages to WARC files, read them back and return a summary row per page.

    The files are kept in `output_dir`, by default a new directory under the checkpoint directory.
    """
    output_dir = output_dir or f"{get_checkpoint_dir(spark)}/archives-{uuid4().hex}"
    archives = warc_writer.write_archives(
        load(spark, data_dir, "pages"), output_dir, now
    )
    records = warc.read_records(warc.read_index(archives)).select(
        col("headers")[warc_writer.PAGE_ID_HEADER.lower()]
        .cast("bigint")
        .alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_columns = ("payload_bytes", "payload_digest")
    return warc.resolve_revisits(
        materialize(records), "page_id", *payload_columns
    ).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(load(spark, data_dir, "pages")).drop("html")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels and predict each document's probability of being high quality."""
    docs = _texts(spark, data_dir)
    forest = quality.fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _select_predictions(quality.score_quality(docs, forest), QUALITY_THRESHOLD)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels and predict each document's toxicity score and toxic spans."""
    docs = _texts(spark, data_dir)
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(
        toxicity.tag_toxicity(docs, model), TOXICITY_THRESHOLD, "toxic_spans"
    )


def search_embeddings_approximately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the approximate top 5 by cosine similarity for every 50th id."""
    vectors = load(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % 50 == 0)
    return graph_search.search_index(graph_search.build_index(vectors), queries, k=5)


def search_embeddings_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to 1/1024 and find the top 10 by inner product for every 100th id."""
    vectors = threshold_search.quantize(load(spark, data_dir, "embeddings"), scale=1024)
    return threshold_search.exact_top_k(
        vectors, vectors.where(col("vec_id") % 100 == 0), k=10
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles."""
    return near_duplicates(_texts(spark, data_dir), shingle_words=3, threshold=0.9)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return counts and a digest of each result."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_duplicate_substrings(
        _texts(spark, data_dir), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-document word counts for a mix 1.5 times the corpus size, capped at two epochs."""
    mix_plan = plan_mix(
        load(spark, data_dir, "documents", "doc_id", "text", "source"), **MIX_CONFIG
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return (
        load_sentencepiece_codec(spark, model_path)
        .round_trip(_texts(spark, data_dir))
        .select(
            "doc_id",
            size("ids").cast("bigint").alias("n_tokens"),
            sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load one label column as (doc_id, label), excluding the held-out fold."""
    labels = load(spark, data_dir, "labels", "doc_id", column).toDF("doc_id", "label")
    return labels.where(~is_held_out())


def load_sentencepiece_codec(
    spark: SparkSession, model_path: str | None = None
) -> PieceCodec:
    """Load a codec from `model_path`, defaulting to `SENTENCEPIECE_MODEL` in $TOKENIZER_DIR."""
    path = model_path or Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    return PieceCodec(spark, load_piece_model(path))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents", "doc_id", "text")


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )
