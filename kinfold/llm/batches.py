"""Utilities for processing Arrow text batches as flat NumPy arrays of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

BATCH_BYTES = 2**19

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"

_TRANSFER_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2**22

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with a batch size suited to text data.

    By default, Spark sends Python up to 64 MB per batch, and both the JVM and Python hold several
    copies. This sets a lower limit on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_TRANSFER_SIZE, None) is None:
        df.sparkSession.conf.set(_TRANSFER_SIZE, str(_TRANSFER_BYTES))
    return df.mapInArrow(func, schema)


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to size-bounded slices of `column`.

    Input columns with the same names are replaced.
    """
    computed_schema = StructType.fromDDL(schema)
    temp_column = f"_{uuid4().hex}"
    input_df = df.withColumn(temp_column, col(column)).drop(*computed_schema.names)
    output_schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, temp_column, batch_size):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch[temp_column])], output_schema.names
            )

    return map_batches(input_df, append_columns, output_schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices where `column` holds at most `size` bytes or elements, plus one whole value."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        slice_ids = (
            lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1] // size
        )
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(slice_ids)), len(slice_ids)]
        ):
            yield batch.slice(start, stop - start)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into batches whose estimated size exceeds `BATCH_BYTES` by at most one row."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if isinstance(value, (str, bytes)) else 8 for value in row
        )
        if size >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_array(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert sorted ranges over concatenated texts into per-text span lists (`SPANS_SCHEMA`)."""
    text_starts = offsets[row_indices_at(starts, offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index for every position in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return row indices like `owners`, but only for the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always True."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of maximal runs of True in `mask`, split at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
