"""Temporary storage for an operator run's intermediate tables that survives executor loss."""

from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kinfold.session import get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """Context manager for a temporary directory under the session's checkpoint directory.

    Every step in the block writes out its result, so Spark is configured to clean up shuffle files
    as soon as a step ends. Peak disk usage is then that of the largest step, not the sum of all.
    The directory is deleted on exit, so checkpoint anything needed later inside the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/scratch-{uuid4().hex}"

    def __enter__(self) -> Self:
        self._released_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._released_before)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet, which supports column pruning, unlike a checkpoint."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
