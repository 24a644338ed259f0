"""Hadoop file system operations that the DataFrame reader and writer APIs do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The normalised, fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, without recursing."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def mark(self, name: str) -> None:
        """Create a marker file if it does not exist. It is empty, so a partial write is impossible."""
        self._files.createNewFile(self._hadoop_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self._files.exists(self._path)
            else 0
        )

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path)

    def write(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(
                f"{self.address} already has {name}; is another job writing there?"
            )

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.address} has no {name}")
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
