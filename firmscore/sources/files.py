"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._hadoop_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified URI; catalogs resolve relative paths against the warehouse."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Fail if it already exists."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was written by someone else"
            )

    def _hadoop_path(self, *parts: JavaObject | str) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(*parts)


class UniqueFolder(Location):
    """A randomly named directory under `parent`. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


class TemporaryFolder(UniqueFolder):
    """A temporary directory, deleted on application exit or earlier by calling `remove`."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        super().remove()
