"""File system operations that Spark's readers and writers don't provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system that Spark uses for `location`: local, HDFS or cloud."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._storage = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._storage.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the names of the files and directories that match a glob pattern."""
        statuses = self._storage.globStatus(self._path(pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def modified_at(self, path: str) -> datetime:
        """Return a file's last modification time in UTC."""
        millis = self._storage.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._storage.getContentSummary(self._path(path)).getLength()

    def create(self, directory: str, name: str, text: str) -> None:
        """Atomically create a small file, so that readers never see a partial write."""
        temp_path = f"{directory}/.{name}.pending"
        stream = self._storage.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, f"{directory}/{name}")

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._storage.mkdirs(self._path(target).getParent())
        if not self._storage.rename(self._path(source), self._path(target)):
            raise OSError(f"could not create {target}")

    @contextmanager
    def workspace(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory path that table readers ignore, and delete it on exit."""
        temp_dir = f"{parent}/_workspace-{uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._storage.delete(self._path(temp_dir), True)
