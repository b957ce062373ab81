"""A lossless candidate filter that avoids all-pairs comparison in similarity joins on large blocks.

A record's fields are split into chunks, and one edit changes at most one chunk. The record's
rarest chunks are selected until editing them all would exceed the maximum distance. Every match
thus contains a selected chunk unchanged (Qin et al., "Efficient Exact Edit Similarity Query
Processing with the Asymmetric Signature Scheme", 2011).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import materialize

_MAX_WIDTH = 12
_WHOLE_BLOCK = -1


def explode_chunk_keys(
    probes: DataFrame, reference: DataFrame, fields: Sequence[str], max_distance: float
) -> tuple[DataFrame, DataFrame]:
    """Explode probes by selected chunk and reference records by n-gram, into the join key `_piece`.

    Both inputs need a unique `id` and a `_block`. Two records in a block share a key if their
    per-field edit distances, each normalized by the longer length, sum to at most `max_distance`.
    """
    width = chunk_width(max_distance / len(fields))
    ref_keys = array_distinct(flatten(_chunk_hashes(fields, width, step=1)["pieces"]))
    indexed = materialize(reference.withColumn("_piece", ref_keys)).withColumn(
        "_piece", explode("_piece")
    )
    # Spark's size estimates ignore the rows added by an explode, so these must not be broadcast.
    key_counts = (
        indexed.groupBy("_piece").agg(count("*").alias("holders")).hint("merge")
    )
    probe_keys = _select_rarest_chunks(
        probes, key_counts, fields, width, max_distance
    ).hint("merge")
    return materialize(probe_keys.join(probes, "id")), indexed


def chunk_width(max_distance_per_field: float) -> int:
    """Return a width about 25% below the largest valid one, so records can skip common chunks.

    Editing all of a field's chunks of width w adds a normalized distance of at least 1 / (w + 1).
    """
    max_width = math.ceil(1 / max_distance_per_field) - 2
    return min(max(math.ceil(0.75 * max_width), 1), _MAX_WIDTH)


def _chunk_hashes(fields: Sequence[str], width: int, step: int) -> Column:
    """Hash each field's substrings starting every `step` characters, then append the block's hash."""

    def make_entry(field_index: int, length: Column, hashes: Column) -> Column:
        return struct(
            lit(field_index).alias("field"),
            length.alias("length"),
            hashes.alias("pieces"),
        )

    def hash_field(field_index: int, name: str) -> Column:
        hashes = transform(
            sequence(lit(1), F.length(name), lit(step)),
            lambda start: xxhash64(
                "_block", lit(field_index), substring(name, start, width)
            ),
        )
        return make_entry(field_index, F.length(name), coalesce(hashes, array()))

    block_entry = make_entry(_WHOLE_BLOCK, lit(1), array(xxhash64("_block")))
    return array(*(hash_field(*field) for field in enumerate(fields)), block_entry)


def _select_rarest_chunks(
    probes: DataFrame,
    key_counts: DataFrame,
    fields: Sequence[str],
    width: int,
    max_distance: float,
) -> DataFrame:
    """Select each probe's join keys: its rarest chunks, or its block if that yields fewer candidates.

    The cheapest way to edit m chunks of a field of length n is by insertions, costing m / (n + m).
    """
    null_count = sum(isnull(name).cast("int") for name in fields).alias("missing")
    chunks = probes.select(
        "id", null_count, inline(_chunk_hashes(fields, width, step=width))
    ).select(
        "id",
        "missing",
        "field",
        "length",
        posexplode("pieces").alias("place", "_piece"),
    )
    record_window = Window.partitionBy("id")
    rarest_first = record_window.orderBy("holders", "field", "place")
    m = row_number().over(Window.partitionBy("id", "field").orderBy("holders", "place"))
    n = col("length")
    is_block = col("field") == _WHOLE_BLOCK
    prefix_cost = col("missing") + F.sum("cost").over(rarest_first) - col("cost")
    candidate_count = F.sum(when(col("picked"), col("holders"))).over(record_window)
    return (
        join_lookup(chunks, key_counts, ["_piece"])
        .repartition("id")
        .withColumn("cost", m / (n + m) - (m - 1) / (n + m - 1))
        .withColumn("picked", prefix_cost <= max_distance)
        .withColumn(
            "too_common", candidate_count >= F.max("holders").over(record_window)
        )
        .where(when(col("too_common"), is_block).otherwise(col("picked")))
        .where(isnotnull("holders"))
        .select("id", "_piece")
        .distinct()
    )
