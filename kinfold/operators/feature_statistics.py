"""Scaling, correlation and drift of feature columns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from kinfold.functions.numbers import round_score, mean, safe_divide, sum_or_zero
from kinfold.operators.ranking import Ordered
from kinfold.operators.staging import create_small_table


def fit_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's `mean`, standard `deviation` after mean imputation, and `coverage`."""

    def summarize_feature(name: str) -> Column:
        sum_of_squares = coalesce(var_pop(name), lit(0.0)) * count(name)
        stddev = sqrt(safe_divide(sum_of_squares, count("*") - 1))
        return struct(
            lit(name).alias("feature_name"),
            mean(name).alias("mean"),
            when(F.min(name) < F.max(name), stddev).otherwise(0.0).alias("deviation"),
            safe_divide(count(name), count("*")).alias("coverage"),
        )

    return df.agg(array(*map(summarize_feature, features)).alias("features")).select(
        inline("features")
    )


def apply_scaler(
    df: DataFrame, scaler: DataFrame, flag_nulls: Sequence[str] = ()
) -> DataFrame:
    """Standardize each feature from `fit_scaler` to zero mean and unit variance.

    Nulls and constant features become 0. Columns in `flag_nulls` get a `<name>_is_null` indicator.
    """
    scaled = {
        name: safe_divide(col(name) - feature_mean, lit(stddev))
        for name, feature_mean, stddev in scaler.select(
            "feature_name", "mean", "deviation"
        ).collect()
    }
    return df.withColumns(
        {**scaled, **{f"{name}_is_null": isnull(name) for name in flag_nulls}}
    )


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the rows where both are non-null.

    Value pairs are partially aggregated within each task, so only the moments are shuffled.
    """
    vectors = df.select(array(*features).cast("array<double>").alias("values"))
    remaining_values = F.slice("values", col("first") + 1, lit(len(features)))
    moments = (
        vectors.select("values", posexplode("values").alias("first", "x"))
        .where(isnotnull("x"))
        .select("first", "x", posexplode(remaining_values).alias("gap", "y"))
        .where(isnotnull("y"))
        .groupBy("first", "gap")
        .agg(
            count("*").alias("pair_count"),
            try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y")).alias(
                "r"
            ),
        )
    )
    feature_pairs = create_small_table(
        df.sparkSession,
        [
            (a, b, min(i, j), abs(i - j))
            for (i, a), (j, b) in product(enumerate(features), repeat=2)
        ],
        "feature_a string, feature_b string, first int, gap int",
    )
    r = col("r")
    return feature_pairs.join(moments, ["first", "gap"], "left").select(
        "feature_a",
        "feature_b",
        coalesce("pair_count", lit(0)).alias("pair_count"),
        when((F.abs(r) > 1) | (col("gap") == 0), signum(r))
        .otherwise(r)
        .alias("correlation"),
    )


def drift(df: DataFrame, features: Sequence[str], is_live: Column) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between baseline and live rows."""
    live_flag = col("_live")
    counts = (
        df.withColumn("_live", is_live)
        .unpivot("_live", list(features), "feature_name", "value")
        .where(isnotnull("value"))
        .groupBy("feature_name", round_score("value").alias("value"))
        .agg(count_if(~live_flag).alias("baseline"), count_if(live_flag).alias("live"))
    )
    ordered = Ordered.of(counts, ["feature_name"], ["value"])
    feature_names = create_small_table(
        df.sparkSession, [(name,) for name in features], "feature_name string"
    )
    totals = (
        ordered.rows.unionByName(feature_names, allowMissingColumns=True)
        .groupBy("feature_name")
        .agg(
            sum_or_zero("baseline").alias("baseline_count"),
            sum_or_zero("live").alias("live_count"),
        )
    )
    cumulative = ordered.running("baseline_so_far", "sum", col("baseline")).running(
        "live_so_far", "sum", col("live")
    )
    baseline_cdf = try_divide("baseline_so_far", "baseline_count")
    cdf_diff = baseline_cdf - try_divide("live_so_far", "live_count")
    # `totals` has one row per feature, so it is safe to broadcast.
    distances = (
        cumulative.rows.join(broadcast(totals), "feature_name")
        .groupBy("feature_name")
        .agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
    )
    return totals.join(distances, "feature_name", "left")
