"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Matches are found by the metric join in `voronoi`. Pivots cannot partition unrelated documents,
because these are all at distance 1 from each other and from every pivot. A blocking step therefore
first splits the corpus into regions that are guaranteed to have no matches between them:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each set is partitioned by shingle hash. If it can differ from a matching set in at most d
   shingles, then at least one of any d + 1 of its partitions also occurs in the other set. In
   particular, the two share one of their d + 1 globally rarest partitions (prefix filtering).
3. Sets that share such a partition, directly or transitively, form a region.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
)

from kinfold.llm import batches
from kinfold.llm.scratch import ScratchDirectory
from kinfold.llm.shared_keys import filter_duplicate_keys
from kinfold.llm.shingles import shingle_sets
from kinfold.llm.tables import materialize_lookup, deduplicate_by_key
from kinfold.llm.voronoi import REGION_LOAD, join_regions
from kinfold.operators.clustering import connected_components
from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import materialize


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    region_load: int = REGION_LOAD,
) -> DataFrame:
    """Return n_shingles, component_id and n_links for each document in `docs` (doc_id, text).

    Two documents match if the Jaccard similarity of their `shingle_sets` is at least `threshold`.
    component_id is the lowest doc_id in the connected component, and n_links counts direct matches,
    including exact duplicates. `region_load` controls task size and does not affect the result.

    Null texts and texts with no words match nothing, and long texts are never truncated. Rows are
    deduplicated by doc_id, keeping the greatest text. A row with a null doc_id has no matches and
    no component. Other columns are ignored; empty input gives empty output.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    return _find_components(texts, shingle_words, threshold, region_load)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the lowest doc_id in each `near_duplicates` component."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    components = _find_components(
        docs.select("doc_id", "text"), shingle_words, threshold, REGION_LOAD
    )
    duplicate_ids = materialize_lookup(
        components.where(col("component_id") < col("doc_id")).select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)


def _find_components(
    texts: DataFrame, shingle_words: int, threshold: float, region_load: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator()
    texts = texts.withColumn("doc_id", col("doc_id").cast("bigint"))
    with ScratchDirectory(texts.sparkSession) as scratch:
        schema = "doc_id bigint, n_shingles bigint, digest binary"
        summarize = partial(_summarize_shingle_sets, shingle_words)
        summaries = scratch.store(batches.map_batches(texts, summarize, schema))
        matchable = summaries.where(isnotnull("doc_id") & (col("n_shingles") > 0))
        representatives = scratch.store(
            matchable.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        regions = _assign_regions(
            texts, representatives, shingle_words, min_similarity, scratch
        )
        members = texts.join(
            representatives.join(regions, "doc_id").hint("shuffle_hash"), "doc_id"
        )
        sets = batches.map_batches(
            members,
            partial(_with_shingle_sets, shingle_words),
            "region string, doc_id bigint, copies bigint, shingles array<bigint>",
        )
        matches = scratch.store(
            join_regions(scratch.store(sets), min_similarity, scratch, region_load)
        )
        components = connected_components(
            matches.drop("links").toDF("id_left", "id_right")
        )
        match_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
        results_by_digest = representatives.join(
            match_counts.join(components.toDF("doc_id", "least"), "doc_id"),
            "doc_id",
            "left",
        ).select(
            "digest",
            coalesce("least", "doc_id").alias("component_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        unmatchable = summaries.where(isnull("doc_id") | (col("n_shingles") == 0))
        return materialize(
            join_lookup(matchable, results_by_digest, ["digest"], "inner")
            .drop("digest")
            .union(unmatchable.select("doc_id", "n_shingles", "doc_id", lit(0)))
        )


def _assign_regions(
    texts: DataFrame,
    representatives: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Assign a `region` to each representative document that has a candidate match."""
    shared_signatures = scratch.store(
        filter_duplicate_keys(
            texts.where(isnotnull("doc_id")),
            partial(_generate_signatures, shingle_words, threshold),
            "key bigint, doc_id bigint, level int, spare int",
        )
    )
    key_counts = shared_signatures.groupBy("key").agg(count("*").alias("holders"))
    frequency_window = Window.partitionBy("doc_id", "level").orderBy(
        desc("holders"), "key"
    )
    rare_signatures = scratch.store(
        join_lookup(
            shared_signatures, key_counts.hint("shuffle_hash"), ["key"], "inner"
        )
        .join(representatives.hint("shuffle_hash"), "doc_id", "left_semi")
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") > col("spare"))
        .select("key", col("doc_id").alias("id_right"))
    )
    min_ids = rare_signatures.groupBy("key").agg(F.min("id_right").alias("id_left"))
    edges = join_lookup(rare_signatures, min_ids, ["key"], "inner").where(
        col("id_left") < col("id_right")
    )
    regions = connected_components(scratch.store(edges.drop("key").distinct()))
    return regions.select("id", col("_cluster_id").cast("string")).toDF(
        "doc_id", "region"
    )


def _generate_signatures(
    shingle_words: int, threshold: Fraction, texts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a signature `key` per set partition; `spare` is how many the prefix filter may drop.

    Two sets are compared at the partitioning level of the smaller one, so each set is also
    partitioned at the levels of the smaller sets it could match.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def get_max_differences(size: int) -> int:
        return size * (denominator - numerator) // numerator

    for batch in batches.slice_batches(texts, "text"):
        keys, metadata = [], []
        sets = shingle_sets(batch["text"], shingle_words)
        for doc_id, shingle_set in zip(batch["doc_id"].tolist(), sets):
            max_differences = get_max_differences(len(shingle_set))
            min_level = get_max_differences(
                len(shingle_set) * numerator // denominator
            ).bit_length()
            for level in (
                range(min_level, max_differences.bit_length() + 1)
                if len(shingle_set)
                else ()
            ):
                prefix_length = min(max_differences + 1, 2**level)
                keys.append(_hash_set_partitions(shingle_set, level, prefix_length))
                metadata.append((doc_id, level, len(keys[-1]) - prefix_length))
        if keys:
            ids, levels, skip_counts = np.repeat(
                metadata, [len(level_keys) for level_keys in keys], axis=0
            ).T
            yield pa.record_batch(
                {
                    "key": np.concatenate(keys).view(np.int64),
                    "doc_id": ids,
                    "level": levels.astype(np.int32),
                    "spare": skip_counts.astype(np.int32),
                }
            )


def _hash_set_partitions(
    shingles: np.ndarray, level: int, prefix_length: int
) -> np.ndarray:
    """Hash a set's non-empty partitions at a level that tolerates 2**level - 1 differences.

    Partitions outnumber differences by a margin that lets the prefix filter drop boilerplate. Sets
    with fewer than `prefix_length` non-empty partitions can match without sharing one, so they get
    a common sentinel key.
    """
    num_partitions = 5 * 2**level // 4 + 3 * math.isqrt(2**level) + 4
    partition_starts = np.flatnonzero(
        batches.is_run_start(shingles // np.uint64(2**64 // num_partitions + 1))
    )
    sums = np.add.reduceat(shingles, partition_starts)
    return (
        sums if len(sums) >= prefix_length else np.append(sums, np.uint64(0))
    ) + np.uint64(level)


def _summarize_shingle_sets(
    shingle_words: int, texts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(texts, "text"):
        sets = list(shingle_sets(batch["text"], shingle_words))
        sizes = [len(shingle_set) for shingle_set in sets]
        digests = [sha256(shingle_set).digest()[:16] for shingle_set in sets]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
        )


def _with_shingle_sets(
    shingle_words: int, members: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(members, "text"):
        sets = list(shingle_sets(batch["text"], shingle_words))
        offsets = batches.lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        shingles = batches.to_list_array(np.concatenate(sets).view(np.int64), offsets)
        yield batch.select(["region", "doc_id", "copies"]).append_column(
            "shingles", shingles
        )
