"""Deterministic sampling based on a seed and row key, independent of order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def uniform_hash(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Return a deterministic value in [0, 1), uniformly distributed over distinct keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def sample_rows(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each key with probability `fraction`, using a filter that runs in the scan stage."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie in 0 to 1, not {fraction}")
    return df.where(uniform_hash(keys, seed) < fraction)
