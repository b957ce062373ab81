"""Bounded, deterministic sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from kinfold.operators.ranking import latest_per_key

NUM_FOLDS = 3
HELD_OUT_FOLD = 1


def is_held_out() -> Column:
    """Return whether a row's doc_id is in the held-out test fold. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the 0/1 `labels` (doc_id, label) of documents in `docs`, resolving conflicts to 1."""
    valid_labels = labels.where(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    return latest_per_key(valid_labels, ["doc_id"], ["label"])


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` rows, ordered by the hash of doc_id."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def attach_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto rows from `sample_by_hash`, keeping the greatest text for duplicate ids."""
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return latest_per_key(joined, ["doc_id"], ["text"])
