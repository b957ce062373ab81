"""Spark session setup and configuration helpers."""

import re
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Lookups on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no usable statistics, so time filters can't skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort when writing only a few partitions, such as verdicts or source systems.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming deduplication keeps every message id in state, so store it on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark clean up its own checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Write metrics arrive as listener events, which are lost if a large stage fills the queue.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # A run compiles several hundred distinct stages and builds thousands of expressions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. If omitted, spark-submit sets `master`."""
    builder = SparkSession.builder.appName("kinfold")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kinfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Limit the size of Spark's generated methods so that the JVM can JIT-compile them.

    Methods over 8,000 bytes run interpreted, and a rule on many fields easily exceeds that size.
    A limit already set on the session is preserved.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, "8000")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
