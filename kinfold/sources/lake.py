"""Parquet tables under one root directory, such as `bronze/customer` or `gold/customer_golden`.

There are three table types, and none of them ever deletes or overwrites data:

- an append-only table is a plain Parquet directory;
- a published table is a series of versioned snapshots, `v000001` and so on. Readers use the latest
  one with a success marker, so a failed job leaves the previous version, never a partial write;
- a log holds a few JSON lines per run, such as metrics. Writing to it triggers no Spark job.

Each table supports one writer at a time. Snapshot expiration is left to storage lifecycle rules.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import create_small_table
from kinfold.session import get_checkpoint_dir
from kinfold.sources.filesystem import FileSystem

METRICS_TABLE = "operations/metrics"
METRICS_SCHEMA = (
    "run_id string, table_name string, phase string, metric_name string, metric_type string, "
    "metric_value double, recorded_at timestamp"
)

_SUCCESS_MARKER = "_SUCCESS"
_SPLIT_COLUMN = "_split_side"


@dataclass(frozen=True)
class Metrics:
    """Aggregate metrics to collect while a table is written."""

    phase: str
    values: Mapping[str, Column]


class SplitResult(NamedTuple):
    """The accepted and rejected rows written by `Lake.publish_split`."""

    kept: DataFrame
    set_aside: DataFrame


class Lake:
    """Reads and writes the tables under `root` for a single run.

    If `root` is omitted, a new directory under the cluster's shared checkpoint directory is used.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ):
        self.spark = spark
        self.run_id = run_id or f"run-{uuid.uuid4().hex}"
        if not re.fullmatch(r"[\w.-]+", self.run_id):
            raise ValueError(f"run id {self.run_id!r} cannot be part of a folder name")
        self.root = (
            root or f"{get_checkpoint_dir(spark)}/kinfold-{self.run_id}"
        ).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._row_counts: dict[str, int] = {}

    def path(self, table: str) -> str:
        """Return the table's base path."""
        return f"{self.root}/{table}"

    def versions(self, table: str) -> dict[int, datetime]:
        """Return a published table's committed snapshot versions, mapped to their commit times."""
        markers = {
            v: f"{self._snapshot(table, v)}/{_SUCCESS_MARKER}"
            for v in self._started(table)
        }
        return {
            v: self._files.modified_at(m)
            for v, m in markers.items()
            if self._files.exists(m)
        }

    def folder(self, table: str) -> str | None:
        """Return the directory holding the table's current data, or None if there is none yet."""
        versions = self._started(table)
        if not versions:
            return self.path(table) if self._files.exists(self.path(table)) else None
        newest_first = (
            self._snapshot(table, version) for version in reversed(versions)
        )
        return next(
            (p for p in newest_first if self._files.exists(f"{p}/{_SUCCESS_MARKER}")),
            None,
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists and can be read."""
        return self.folder(table) is not None

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table's current data. If `schema` is given, a missing table reads as empty."""
        data_dir = self.folder(table)
        if schema is None:
            if data_dir is None:
                raise FileNotFoundError(f"there is no table at {self.path(table)}")
            is_append_only = data_dir == self.path(table)
            return self.spark.read.parquet(data_dir, mergeSchema=is_append_only)
        return self.spark.read.schema(schema).parquet(*([data_dir] if data_dir else []))

    def row_count(self, table: str) -> int:
        """Return the table's row count. Counts are cached for snapshots published by this run."""
        cached_count = self._row_counts.get(self.folder(table))
        return (
            self.read(table, StructType()).count()
            if cached_count is None
            else cached_count
        )

    def read_as_of(self, table: str, as_of: int | datetime) -> DataFrame:
        """Read a published table as of a version number or timestamp (time travel)."""
        versions = self.versions(table)
        if isinstance(as_of, datetime):
            version = max(
                (v for v, ts in versions.items() if ts <= as_of), default=None
            )
        else:
            version = as_of
        if version not in versions:
            raise FileNotFoundError(f"{self.path(table)} has no snapshot as of {as_of}")
        return self.spark.read.parquet(self._snapshot(table, version))

    def publish(
        self,
        df: DataFrame,
        table: str,
        metrics: Metrics | None = None,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write `df` as the table's next snapshot and return that snapshot.

        `keep` is applied after metrics are observed, so they can count the rows it filters out.
        """
        with self.measuring(df, table, metrics) as observed_df:
            output_df = keep(observed_df)
            observation = Observation()
            counted_df = output_df.observe(observation, F.count("*").alias("rows"))
            snapshot_dir = self.publish_files(
                table, _compressed_writer(counted_df).parquet
            )
        self._row_counts[snapshot_dir] = observation.get["rows"]
        return self.spark.read.schema(output_df.schema).parquet(snapshot_dir)

    def publish_split(
        self,
        df: DataFrame,
        condition: Column,
        accepted_table: str,
        rejected_table: str,
        metrics: Metrics | None = None,
    ) -> SplitResult:
        """Publish rows matching `condition` to `accepted_table` and the rest to `rejected_table`.

        The data is computed and written once, partitioned by outcome, and each partition directory
        is then renamed to become its table's next snapshot. The metrics cover both tables.
        """
        tables = (accepted_table, rejected_table)
        observation = Observation()
        counts = (
            count_if(col(_SPLIT_COLUMN) == label).alias(label)
            for label in SplitResult._fields
        )
        accepted_label, rejected_label = SplitResult._fields
        with self._files.workspace(self.root) as staging_dir:
            with self.measuring(df, accepted_table, metrics) as observed_df:
                labeled_df = observed_df.withColumn(
                    _SPLIT_COLUMN,
                    when(condition, accepted_label).otherwise(rejected_label),
                )
                _compressed_writer(labeled_df.observe(observation, *counts)).parquet(
                    staging_dir, partitionBy=_SPLIT_COLUMN
                )
            published_dfs = [
                self._adopt(
                    f"{staging_dir}/{_SPLIT_COLUMN}={label}",
                    table,
                    observation.get[label],
                    df.schema,
                )
                for label, table in zip(SplitResult._fields, tables)
            ]
        return SplitResult(*published_dfs)

    def publish_files(self, table: str, write: Callable[[str], None]) -> str:
        """Call `write` on the table's next snapshot directory, commit it and return its path."""
        snapshot_dir = self._snapshot(table, max(self._started(table), default=0) + 1)
        write(snapshot_dir)
        if not self._files.exists(f"{snapshot_dir}/{_SUCCESS_MARKER}"):
            self._files.create(snapshot_dir, _SUCCESS_MARKER, "")
        return snapshot_dir

    def append(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        metrics: Metrics | None = None,
    ) -> DataFrame:
        """Append `df` to an append-only table and return the full table."""
        with self.measuring(df, table, metrics) as observed_df:
            _compressed_writer(observed_df).parquet(
                self.path(table), "append", list(partition_by)
            )
        return self.read(table, df.schema).select(*df.columns)

    def append_new(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        metrics: Metrics | None = None,
    ) -> DataFrame:
        """Append only rows whose keys are not yet in the table, so that retries are idempotent."""
        if self.exists(table):
            df = join_lookup(
                df, self.read(table, df.schema).select(*keys), keys, "left_anti"
            )
        return self.append(df, table, partition_by, metrics)

    def log(self, table: str, entries: Iterable[Mapping[str, object]]) -> None:
        """Atomically append a few entries to a log, adding the run ID and a timestamp to each."""
        metadata = {"run_id": self.run_id, "recorded_at": datetime.now(UTC).isoformat()}
        lines = "".join(json.dumps({**metadata, **entry}) + "\n" for entry in entries)
        self._files.create(self.path(table), f"{uuid.uuid4().hex}.json", lines)

    def read_log(self, table: str, schema: str) -> DataFrame:
        """Read a log's entries from all runs."""
        return self.spark.read.schema(schema).json(
            [self.path(table)] if self.exists(table) else []
        )

    def record(
        self, table: str, phase: str, values: Mapping[str, int | float | None]
    ) -> None:
        """Append a table's metrics to the metrics log. Integer values are recorded as counts."""
        entries = [
            {
                "table_name": table,
                "phase": phase,
                "metric_name": name,
                "metric_type": "count" if isinstance(value, int) else "metric",
                "metric_value": value,
            }
            for name, value in values.items()
        ]
        self.log(METRICS_TABLE, entries)

    def metrics(self) -> DataFrame:
        """Return the metrics recorded by all runs, one per row."""
        return self.read_log(METRICS_TABLE, METRICS_SCHEMA)

    @contextmanager
    def measuring(
        self, df: DataFrame, table: str, metrics: Metrics | None
    ) -> Iterator[DataFrame]:
        """Yield `df` for a single write, then record the metrics observed during that write."""
        if metrics is None:
            yield df
            return
        observation = Observation()
        yield df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.values.items())
        )
        self.record(table, metrics.phase, observation.get)

    def _adopt(
        self, partition_dir: str, table: str, count: int, schema: StructType
    ) -> DataFrame:
        """Publish a staged partition. Spark creates no directory for an empty partition."""
        if count:
            snapshot_dir = self.publish_files(
                table, partial(self._files.rename, partition_dir)
            )
        else:
            snapshot_dir = self.publish_files(
                table, create_small_table(self.spark, [], schema).write.parquet
            )
        self._row_counts[snapshot_dir] = count
        return self.spark.read.schema(schema).parquet(snapshot_dir)

    def _started(self, table: str) -> list[int]:
        names = self._files.matching(f"{self.path(table)}/v[0-9]*")
        return sorted(int(name[1:]) for name in names if name[1:].isdigit())

    def _snapshot(self, table: str, version: int) -> str:
        return f"{self.path(table)}/v{version:06d}"


def _compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd writer. Snapshots accumulate, so compress them more than Spark's default."""
    return df.write.option("compression", "zstd")
