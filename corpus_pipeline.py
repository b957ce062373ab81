"""Pipeline that turns raw documents into a tokenized training mix.

Each stage in `STAGES` takes the Spark session, the previous stage's output, and the input table
directory. All but the last return only the columns of the documents table. Empty input produces
empty output, and texts are never truncated, regardless of length.
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from kinfold.llm import jobs, mixing, toxicity
from kinfold.llm.jaccard_join import drop_near_duplicates
from kinfold.llm.substring_dedup import remove_duplicate_substrings
from kinfold.llm.tables import COLUMNS, load
from kinfold.session import build_session, get_checkpoint_dir

DOCUMENT = COLUMNS["documents"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it flags.

    Rows are scored on text only, and null or empty text is non-toxic. If there are no training
    labels, all rows are kept.
    """
    model = toxicity.fit_toxicity(docs, jobs.training_labels(spark, sf_dir, "toxic"))
    scored_df = toxicity.tag_toxicity(docs.select(*DOCUMENT), model)
    return scored_df.where(col("score") < jobs.TOXICITY_THRESHOLD).select(*DOCUMENT)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest doc_id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on 5-word shingles. Rows with no
    words or a null doc_id are kept, and rows sharing a doc_id are deduplicated.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT), shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, keeping the first occurrence.

    Recomputes n_chars and drops documents whose entire text is removed. Rows with null or empty
    text or a null doc_id pass through unchanged. Rows sharing a doc_id are deduplicated.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(*DOCUMENT), jobs.MIN_REPEAT_BYTES, whole_characters=True
    )
    is_unchanged = size("removed_spans") == 0
    remaining_text = col("kept").cast("string")
    updates = {
        "text": when(is_unchanged, col("text")).otherwise(remaining_text),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length(remaining_text)),
    }
    return (
        deduped_df.where(is_unchanged | (remaining_text != ""))
        .withColumns(updates)
        .select(*DOCUMENT)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match the weights in `jobs.MIX_CONFIG`.

    Upsampled rows are repeated with the same doc_id. A null source is treated as its own source,
    and every row counts as a document regardless of its id or text.
    """
    plan_df = mixing.plan_mix(docs.select(*DOCUMENT), **jobs.MIX_CONFIG)
    return mixing.explode_copies(plan_df).select(*DOCUMENT)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token `ids`. Null or empty text has no tokens.

    `is_lossless` indicates whether decoding the ids reproduces the original text.
    """
    encoded_df = jobs.load_sentencepiece_codec(spark).round_trip(docs.select(*DOCUMENT))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each result to `<output_dir>/<stage>`.

    `output_dir` defaults to a new directory under the session's checkpoint directory.
    """
    output_dir = output_dir or f"{get_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Prepare the token ids of a training mix.")
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
