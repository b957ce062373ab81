"""Exact substring deduplication with sharded suffix arrays.

A window is a substring of `min_length` bytes. Finding all duplicate windows only requires that
equal windows land in the same suffix array, so the corpus is sharded with one array per shard:

1. A window's anchor (minimizer) is its fixed-length substring with the smallest hash, so equal
   windows have equal anchors. A window whose anchor occurs once in the corpus is unique.
2. Each remaining anchor is assigned a partition key, `home`, which identifies one of the passages
   containing it. The anchors of a duplicated text mostly share that key, so the text is shuffled
   in long segments.
3. Each shard holds the segments for a subset of the keys. Its suffixes are sorted bucket by bucket
   (`suffix_array`), and windows are compared in full, so hash collisions cannot affect the result.
4. A key too large for one shard is salted and split. Only the first occurrence of a window in each
   split remains a candidate, and the candidates are reprocessed with longer, more selective anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from kinfold.llm import batches
from kinfold.llm.hashing import hash_substrings
from kinfold.llm.scratch import ScratchDirectory
from kinfold.llm.shared_keys import filter_duplicate_keys
from kinfold.llm.suffix_array import mark_duplicate_windows
from kinfold.llm.tables import deduplicate_by_key, join_results
from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import materialize, materialize_measured
from kinfold.session import get_shuffle_partitions

SHARD_BYTES = 2**21

_PASSAGE_KEY = ("doc_id", "offset")
_PASSAGES_PER_SHARD = 8
_ANCHOR_BATCH_BYTES = 2**16


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    *,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the deduplicated text (`kept`) and its `removed_spans` to `docs` (doc_id, text).

    Texts are treated as UTF-8 bytes. A byte is removed if it lies in a window of `min_length` bytes
    that also occurs earlier in the input: in a document with a smaller id, or at a smaller offset
    in the same document. With `whole_characters`, a character is removed only if all of its bytes
    are, so `kept` is valid UTF-8.

    Null texts are treated as empty, and long texts are never truncated. Rows are deduplicated by
    doc_id, keeping the greatest text. Rows with a null doc_id cannot be ordered, so they are kept
    intact and cause no removals. Input columns with the same names as the added columns are
    replaced. Empty input produces empty output.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_spans = find_duplicate_spans(docs, min_length, shard_bytes)
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("removed_spans")
    )
    marked = join_results(docs.drop("kept"), spans_by_doc, "doc_id")
    added_schema = StructType.fromDDL(
        f"removed_spans {batches.SPANS_SCHEMA}, kept binary"
    )
    schema = StructType([*marked.schema.fields[:-1], *added_schema.fields])
    return batches.map_batches(marked, partial(_remove_spans, whole_characters), schema)


def find_duplicate_spans(
    docs: DataFrame, min_length: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the byte ranges (doc_id, start, stop) covered by windows that also occur earlier.

    Ranges may overlap, and document ids must be unique. `shard_bytes` controls task size and does
    not affect which bytes are covered.
    """
    passages = _split_into_passages(
        docs, min_length, shard_bytes // _PASSAGES_PER_SHARD + 1
    )
    anchor_length = min_length // 3 + 1
    spans_by_round = []
    with ScratchDirectory(docs.sparkSession) as scratch:
        while not (spans_by_round and passages.isEmpty()):
            segments = _find_candidate_segments(
                passages, min_length, anchor_length, scratch
            )
            shards = _assign_shards(
                segments, passages, shard_bytes, seed=len(spans_by_round)
            )
            shard_results = scratch.store(
                shards.groupBy("shard").applyInArrow(
                    lambda shard: _find_shard_duplicates(shard, min_length),
                    "doc_id bigint, offset bigint, stop bigint, bytes binary",
                )
            )
            spans_by_round.append(shard_results.where(isnull("bytes")).drop("bytes"))
            passages = shard_results.where(isnotnull("bytes")).drop("stop")
            anchor_length = min_length - (min_length - anchor_length) // 4
        return materialize(
            reduce(DataFrame.union, spans_by_round).toDF("doc_id", "start", "stop")
        )


def _split_into_passages(docs: DataFrame, min_length: int, stride: int) -> DataFrame:
    """Split texts into passages (doc_id, offset, bytes) so that each window lies in exactly one."""
    text_bytes = col("text").cast("binary")
    last_window_start = octet_length("text").cast("bigint") - min_length
    offset = explode(sequence(lit(0), last_window_start, lit(stride))).alias("offset")
    passage_bytes = substring(
        "bytes", (col("offset") + 1).cast("int"), stride + min_length - 1
    )
    return (
        docs.where(isnotnull("doc_id") & (last_window_start >= 0))
        .select(col("doc_id").cast("bigint"), offset, text_bytes.alias("bytes"))
        .withColumn("bytes", passage_bytes)
    )


def _find_candidate_segments(
    passages: DataFrame, min_length: int, anchor_length: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return passage segments (`start`, `size`) that may contain duplicates, keyed by `home`."""
    window_ranges = scratch.store(
        filter_duplicate_keys(
            passages,
            partial(_anchored_windows, min_length, anchor_length),
            "key bigint, doc_id bigint, offset bigint, start int, windows int",
        )
    )
    partition_key = (
        col("key") if anchor_length == min_length else xxhash64(*_PASSAGE_KEY)
    )
    partition_lookup = window_ranges.groupBy("key").agg(
        F.min(partition_key).alias("home")
    )
    keyed_ranges = join_lookup(
        window_ranges, partition_lookup.hint("shuffle_hash"), ["key"], "inner"
    )
    # Gaps and islands: adjacent ranges are preceded by the same number of skipped windows.
    window_spec = Window.partitionBy(*_PASSAGE_KEY, "home").orderBy("start")
    running_total = F.sum("windows").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return scratch.store(
        keyed_ranges.withColumn(
            "skipped", col("start") + col("windows") - running_total
        )
        .groupBy(*_PASSAGE_KEY, "home", "skipped")
        .agg(
            F.min("start").alias("start"),
            (F.sum("windows") + min_length - 1).alias("size"),
        )
        .drop("skipped")
    )


def _anchored_windows(
    min_length: int, anchor_length: int, passages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of consecutive windows that share an anchor, with the anchor hash as `key`."""
    anchors_per_window = min_length - anchor_length + 1
    for batch in batches.slice_batches(passages, "bytes", _ANCHOR_BATCH_BYTES):
        data, offsets = batches.flatten_bytes(batch["bytes"])
        hashes = hash_substrings(data, anchor_length)
        position_mask = np.uint64(2 ** len(data).bit_length() - 1)
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < anchors_per_window:
            step = min(width, anchors_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        is_range_start = batches.is_run_start(minimizers)
        is_range_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_range_start)
        keys, row_idx = hashes[
            minimizers[starts] & position_mask
        ], batches.row_indices_at(starts, offsets)
        # Periodic text repeats an anchor many times in a row. Two ranges suffice to flag it.
        is_first = batches.is_run_start(keys) | batches.is_run_start(row_idx)
        keep_mask = is_first | np.roll(is_first, 1)
        starts, keys, row_idx = starts[keep_mask], keys[keep_mask], row_idx[keep_mask]
        stops = np.minimum(
            np.append(starts[1:], len(minimizers)),
            offsets[row_idx + 1] - min_length + 1,
        )
        columns = {
            "key": keys.view(np.int64),
            **{name: batch[name].to_numpy()[row_idx] for name in _PASSAGE_KEY},
            "start": (starts - offsets[row_idx]).astype(np.int32),
            "windows": (stops - starts).astype(np.int32),
        }
        yield pa.record_batch(
            {name: values[stops > starts] for name, values in columns.items()}
        )


def _assign_shards(
    segments: DataFrame, passages: DataFrame, shard_bytes: int, seed: int
) -> DataFrame:
    """Extract segments as passages and assign each a `shard`. `is_split` flags salted keys."""
    total_bytes = segments.agg(F.sum("size")).first()[0] or 0
    num_partitions = get_shuffle_partitions(segments.sparkSession)
    num_shards = num_partitions * (
        2 * total_bytes // (shard_bytes * num_partitions) + 1
    )
    split_counts = segments.groupBy("home").agg(
        ceil(F.sum("size") / shard_bytes).alias("parts")
    )
    skewed_keys = materialize_measured(split_counts.where(col("parts") > 1))
    salt = pmod(xxhash64(lit(seed), *_PASSAGE_KEY, "start"), col("parts"))
    segments_with_splits = join_lookup(segments, skewed_keys.for_join, ["home"])
    sharded = passages.join(
        segments_with_splits.hint("shuffle_hash"), list(_PASSAGE_KEY)
    ).select(
        pmod(xxhash64("home", salt), lit(num_shards)).cast("int").alias("shard"),
        isnotnull("parts").alias("is_split"),
        "doc_id",
        (col("offset") + col("start")).alias("offset"),
        substring("bytes", col("start") + 1, col("size").cast("int")).alias("bytes"),
    )
    # Suffix sorting is expensive for its input size, so Spark must not coalesce these partitions.
    return sharded.repartitionById(num_partitions, "shard")


def _find_shard_duplicates(shard: pa.Table, min_length: int) -> pa.Table:
    """Return a shard's duplicate spans (null `bytes`) and unresolved spans (with `bytes`)."""
    shard = shard.sort_by([(name, "ascending") for name in _PASSAGE_KEY])
    data, offsets = batches.flatten_bytes(shard["bytes"].combine_chunks())
    window_counts = np.diff(offsets) - min_length + 1
    is_duplicate = mark_duplicate_windows(
        data, batches.concat_ranges(offsets[:-1], window_counts), min_length
    )
    is_split = np.zeros(len(data), bool)
    is_split[
        batches.concat_ranges(
            offsets[:-1], window_counts * shard["is_split"].to_numpy()
        )
    ] = True
    duplicates = batches.find_runs(is_duplicate, offsets)
    unresolved = batches.find_runs(is_split & ~is_duplicate, offsets)
    starts, stops = np.concatenate([duplicates, unresolved], axis=1)
    row_idx = batches.row_indices_at(starts, offsets)
    shift = shard["offset"].to_numpy()[row_idx] - offsets[row_idx]
    texts = [
        data[start : stop + min_length - 1].tobytes()
        for start, stop in zip(*unresolved)
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(row_idx),
            "offset": starts + shift,
            "stop": stops + shift + min_length - 1,
            "bytes": pa.array([None] * len(duplicates[0]) + texts, pa.binary()),
        }
    )


def _remove_spans(
    whole_characters: bool, marked: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the spans in the last column and append the bytes outside them as `kept`."""
    for batch in batches.slice_batches(marked, "text"):
        data, offsets = batches.flatten_bytes(batch["text"])
        spans = batch["removed_spans"].flatten()
        doc_starts = np.repeat(
            offsets[:-1], batch["removed_spans"].value_lengths().fill_null(0)
        )
        is_removed = np.zeros(len(data), bool)
        for start, stop in zip(
            *(doc_starts + bound.to_numpy() for bound in spans.flatten())
        ):
            is_removed[start:stop] = True
        if whole_characters:
            _unmark_partial_characters(data, is_removed)
        starts, stops = batches.find_runs(is_removed, offsets)
        cumulative_removed = batches.lengths_to_offsets(stops - starts)[
            np.searchsorted(starts, offsets)
        ]
        deduplicated_texts = np.split(
            data[~is_removed], (offsets - cumulative_removed)[1:-1]
        )
        added_columns = [
            batches.to_span_array(starts, stops, offsets),
            pa.array([text.tobytes() for text in deduplicated_texts], pa.binary()),
        ]
        yield pa.record_batch(
            [*batch.columns[:-1], *added_columns], [*batch.schema.names, "kept"]
        )


def _unmark_partial_characters(data: np.ndarray, is_removed: np.ndarray) -> None:
    """Unmark partially marked UTF-8 characters in place. Each has up to 3 continuation bytes."""
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    for _ in range(3):
        splits = continuation_idx[
            is_removed[continuation_idx] != is_removed[continuation_idx - 1]
        ]
        is_removed[splits] = is_removed[splits - 1] = False
