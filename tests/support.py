"""Result comparison helpers and pure Python reference implementations of library operations."""

import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.jobs import statements
from kinfold.sources.inputs import SCHEMAS

STATEMENTS = statements.load(statements.SQL_DIR)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def run_named_statement(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements by name."""
    return run_sql(STATEMENTS[name], data_dir)


def write_input_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write rows as Parquet input tables, filling omitted columns with null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only `columns`."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    values = (
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    )
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that `actual_df` matches `expected` on all of the expected table's columns."""
    assert_same_rows(
        sorted_rows(actual_df, *expected.column_names), sorted_rows(expected)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ShuffleMeasurement(NamedTuple):
    """An action's return value and its total shuffle write records and bytes."""

    result: object
    rows: int
    size: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMeasurement:
    """Run `action` with automatic broadcast joins disabled and sum its shuffle write metrics."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    num_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    return ShuffleMeasurement(
        result, num_rows, sum(stage.shuffleWriteBytes() for stage in stages)
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def similarity(a: str | None, b: str | None) -> float:
    """Return 1 - Levenshtein distance / max length, or 0 if either string is null or empty."""
    if not a or not b:
        return 0.0
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return 1 - row[-1] / max(len(a), len(b))


def find_connected_components(ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {vertex: vertex for vertex in ids}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in parent}


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not isinstance(v, float)
    ]
    return non_float_keys, [round(v, 7) for v in row if isinstance(v, float)]
