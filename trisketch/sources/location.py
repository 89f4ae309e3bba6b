"""Lightweight file operations for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._handle).depth()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries under this folder that match a glob pattern."""
        statuses = self._system.globStatus((self / pattern)._handle) or []
        pattern_depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-pattern_depth:])
            for status in statuses
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry under this folder matches a glob pattern."""
        return bool(self._system.globStatus((self / pattern)._handle))

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. An existing file is never overwritten.

        Detecting concurrent writers requires an atomic rename, which object stores do not support.
        """
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"{self.path} was written by another job")


class TemporaryFolder(Location):
    """A uniquely named temporary folder, deleted by ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tmp-{uuid.uuid4().hex}")
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._handle)
        self._system.delete(self._handle, True)
