"""Tests that text is sent to Python workers and processed in size-bounded batches."""

import pyarrow as pa
from pyspark.sql.functions import lit

from kinfold.llm import batches


def test_slice_batches_bounds_size_and_preserves_rows():
    texts = ["abc", None, "", "x" * 50, "de", "fghi", "jk", "l"]
    slices = batches.slice_batches([pa.record_batch({"text": texts})], "text", size=6)
    expected = [texts[:4], ["de"], ["fghi", "jk"], ["l"]]
    assert [batch["text"].to_pylist() for batch in slices] == expected


def test_long_texts_are_sent_in_small_batches(spark):
    def get_batch_sizes(input_batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in input_batches)

    texts_df = spark.range(2000, numPartitions=1).select(
        lit("x" * 10_000).alias("text")
    )
    batch_sizes = [
        row.bytes
        for row in batches.map_batches(
            texts_df, get_batch_sizes, "bytes bigint"
        ).collect()
    ]
    assert sum(batch_sizes) > 20_000_000 > 4 * max(batch_sizes)
