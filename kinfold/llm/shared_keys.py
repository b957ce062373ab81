"""Find the few duplicates in a very large collection of hashed keys."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from kinfold.llm.batches import Batches, map_batches

_BUFFER_ROWS = 2**19


def filter_duplicate_keys(
    df: DataFrame, map_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Return the rows produced by `map_fn` whose `key` occurs more than once.

    Requires one shuffle. Two rows are enough to detect a duplicate, so each task sends at most two
    per key and buffer to the key's partition and salts the rest to avoid skew from hot keys.
    """
    salted_df = map_batches(
        df, lambda batches: _salt_batches(map_fn(batches)), f"{schema}, salt int"
    )
    key_count = count("*").over(Window.partitionBy("key", "salt"))
    flagged_df = salted_df.withColumn("is_shared", (col("salt") > 0) | (key_count > 1))
    return flagged_df.where("is_shared").drop("salt", "is_shared")


def _salt_batches(batches: Batches) -> Batches:
    for batch in _coalesce_batches(batches):
        keys = batch["key"].to_numpy()
        order = np.argsort(keys)
        sorted_keys = keys[order]
        rows_to_salt = order[2:][sorted_keys[2:] == sorted_keys[:-2]]
        salts = np.zeros(len(keys), np.int32)
        salts[rows_to_salt] = rows_to_salt + 1
        yield batch.append_column("salt", pa.array(salts))


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _BUFFER_ROWS:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
