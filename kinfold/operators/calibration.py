"""Calibrate matcher scores to the match rates observed on labelled pairs."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import materialize_counted

MAX_POOLS_PER_TASK = 200_000

_GRID_CELLS = 1024


def fit_curves(
    labelled: DataFrame, group_col: str, pools_per_task: int = MAX_POOLS_PER_TASK
) -> DataFrame:
    """Fit an isotonic regression curve per group and return its breakpoints (`score`, `rate`).

    Uses the pool adjacent violators algorithm: each distinct `match_probability` starts as a pool,
    which merges with the next one unless that has a higher rate. Merge order doesn't matter, so
    pools are merged repeatedly within range partitions of about `pools_per_task` rows until they
    fit in one partition. Raises ValueError if the curves have too many steps to fit.
    """
    score = col("match_probability")
    pools, pool_count = materialize_counted(
        labelled.dropna(subset=[group_col, "match_probability", "is_match"])
        .groupBy(group_col, score.alias("low"), score.alias("high"))
        .agg(F.sum("is_match").alias("matches"), count("*").alias("pairs"))
    )
    while True:
        previous_count = pool_count
        num_partitions = max(math.ceil(pool_count / pools_per_task), 1)
        sorted_pools = pools.repartitionByRange(
            num_partitions, group_col, "low"
        ).sortWithinPartitions(group_col, "low")
        pools, pool_count = materialize_counted(
            sorted_pools.mapInArrow(_pool_adjacent_violators, pools.schema)
        )
        if num_partitions == 1:
            endpoints = explode(array_distinct(array("low", "high"))).alias("score")
            return pools.select(
                group_col, endpoints, (col("matches") / col("pairs")).alias("rate")
            )
        if pool_count == previous_count:
            raise ValueError(
                f"the curves have more than {pools_per_task} steps; round the scores"
            )


def apply_curves(scored: DataFrame, curves: DataFrame, group_col: str) -> DataFrame:
    """Add `calibrated_probability` by linear interpolation, clamped to the curve's end values.

    Each curve segment is indexed by the fixed grid cells it overlaps, so a pair's segment can be
    looked up with an equi-join.
    """
    score = col("score")
    rate = col("rate")
    probability = col("match_probability")
    score_window = Window.partitionBy(group_col).orderBy("score")
    lower_bounds = curves.groupBy(group_col).agg(
        lit(float("-inf")).alias("score"), F.min(rate).alias("rate")
    )
    segments = (
        curves.unionByName(lower_bounds)
        .withColumn("end", lead(score, default=float("inf")).over(score_window))
        .withColumn("rise", lead(rate).over(score_window) - rate)
        .withColumn("_cell", explode(sequence(_cell(score), _cell(col("end")))))
    )
    segments_by_cell = segments.groupBy(group_col, "_cell").agg(
        collect_list(struct("score", "end", "rate", "rise")).alias("_segments")
    )
    matching_segments = F.filter(
        "_segments", lambda s: (s.score <= probability) & (probability < s.end)
    )
    segment = col("_segment")
    rate_delta = (
        segment.rise * (probability - segment.score) / (segment.end - segment.score)
    )
    calibrated = when(segment.rise > 0, segment.rate + rate_delta).otherwise(
        segment.rate
    )
    return (
        join_lookup(
            scored.withColumn("_cell", _cell(probability)),
            segments_by_cell,
            [group_col, "_cell"],
        )
        .withColumn("_segment", get(matching_segments, 0))
        .select(*scored.columns, calibrated.alias("calibrated_probability"))
    )


def _cell(score: Column) -> Column:
    return floor(least(greatest(score, lit(0.0)), lit(1.0)) * _GRID_CELLS)


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pools = []
    for batch in batches:
        for group, low, high, matches, pairs in zip(*batch.to_pydict().values()):
            while pools:
                last_group, last_low, _, last_matches, last_pairs = pools[-1]
                if last_group != group or last_matches * pairs < matches * last_pairs:
                    break
                low = last_low
                matches = matches + last_matches
                pairs = pairs + last_pairs
                pools.pop()
            pools.append((group, low, high, matches, pairs))
    if pools:
        yield pa.record_batch(list(zip(*pools)), schema=batch.schema)
