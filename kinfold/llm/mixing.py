"""Mix corpus sources to target weights by systematic sampling, using only the DataFrame API.

Each source's documents are sorted by size, and a cumulative sum of their expected copy counts is
computed from a random offset. A document is sampled once for each integer boundary that its
interval crosses, so its copy count is the expected value rounded up or down. Because all sizes are
sampled at the same rate, a source deviates from its target by less than its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from kinfold.operators.ranking import Ordered
from kinfold.operators.staging import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Documents with the same source and size are hashed into this many buckets, summed independently.
_NUM_BUCKETS = 1024
# Decimal sums are exact, so results don't depend on partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"
_PLAN_COLUMNS = ("size", "source_size", "target", "copies", "taken")

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add a `copies` column to `docs` (doc_id, text, source) with each document's sample count.

    The other added columns are word counts: the document's `size`, its sampled total `taken`, and
    its source's `source_size` and `target`. A total of `budget` times the corpus size is allocated
    to sources by weight. Each target is capped at `max_epochs` times the source size, and the
    excess is redistributed to the other sources. `weights` is either a mapping from source to
    weight (0 for missing sources) or a sequence cycled over the sources in code point order. The
    result is deterministic for a given seed.

    A null source is treated as a regular source and sorts last. Null text has size 0, and a source
    of size 0 gets no copies. Every row counts as a document, even with a null or duplicate doc_id.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    doc_hash = xxhash64(lit(seed), "doc_id")
    docs, bucket_keys = docs.drop(*_PLAN_COLUMNS), ["line", "size", "cell"]
    input_aliases = [f"input_{i}" for i in range(len(docs.columns))]
    bucketed_docs = docs.select(
        "*",
        _source_key(col("source")),
        size,
        pmod(doc_hash, lit(_NUM_BUCKETS)),
        xxhash64(doc_hash, "text"),
    ).toDF(*input_aliases, *bucket_keys, "place")
    bucket_counts = materialize(
        bucketed_docs.groupBy(*bucket_keys).agg(count("*").alias("documents"))
    )
    word_count = col("size") * col("documents")
    sources = bucket_counts.groupBy("line").agg(F.sum(word_count).alias("source_size"))
    targets = _with_targets(_with_weights(sources, weights), budget, max_epochs)

    offset_in_bucket = _exclusive_running_sum(
        col("expected"), Window.partitionBy(*bucket_keys), "place"
    )
    doc_offset = col("cell_start") + offset_in_bucket
    copies = floor(doc_offset + col("expected")) - floor(doc_offset)
    return (
        bucketed_docs.join(_bucket_offsets(bucket_counts, targets, seed), bucket_keys)
        .withColumn("copies", copies.cast("int"))
        .withColumn("taken", col("copies") * col("size"))
        .select(*input_aliases, *_PLAN_COLUMNS)
        .toDF(*docs.columns, *_PLAN_COLUMNS)
    )


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, numbered in the `copy` column."""
    sampled_df = plan_df.where(col("copies") > 0)
    return sampled_df.withColumn("copy", explode(sequence(lit(1), "copies")))


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves source order, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    weight_array = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        source_keys = array(*(_source_key(lit(source)) for source in weights))
        weight = coalesce(
            try_element_at(map_from_arrays(source_keys, weight_array), "line"), lit(0.0)
        )
    else:
        ordered_sources = Ordered.of(
            sources.withColumn("corpus", lit(0)), ["corpus"], ["line"]
        )
        sources = ordered_sources.running(
            "earlier", "sum", lit(1), inclusive=False
        ).rows
        weight = weight_array[(col("earlier") % len(values)).cast("int")]
    return materialize(sources.select("line", "source_size", weight.alias("weight")))


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Set targets by water-filling: raise words per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, level * weight)).drop(
                "weight"
            )
        level = next_level


def _bucket_offsets(
    bucket_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each bucket's `expected` copies per document and its offset in the running sum.

    The windows run over sizes within a source, then buckets within a size, never over documents.
    """
    expected = coalesce(try_divide("target", "source_size"), lit(0)).cast(_DECIMAL_TYPE)
    random_offset = (pmod(xxhash64(lit(seed), "line"), lit(2**32)) / 2**32).cast(
        _DECIMAL_TYPE
    )
    total_expected = (col("documents") * col("expected")).cast("decimal(26, 12)")
    size_offsets = (
        bucket_counts.groupBy("line", "size")
        .agg(F.sum("documents").alias("documents"))
        .join(targets.withColumn("expected", expected), "line")
        .withColumn(
            "start",
            random_offset
            + _exclusive_running_sum(
                total_expected, Window.partitionBy("line"), "size"
            ),
        )
        .drop("documents")
    )
    offset_in_size = _exclusive_running_sum(
        total_expected, Window.partitionBy("line", "size"), "cell"
    )
    joined_df = bucket_counts.join(size_offsets, ["line", "size"])
    return joined_df.withColumn("cell_start", col("start") + offset_in_size).drop(
        "start", "documents"
    )


def _exclusive_running_sum(value: Column, window: WindowSpec, order_col: str) -> Column:
    preceding_window = window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0)).cast("decimal(26, 12)")
