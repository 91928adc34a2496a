"""Hadoop FileSystem wrapper for paths on local disk, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def children(self) -> list[Folder]:
        """Return the directory entries sorted by name, or an empty list if the path does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._location)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively. Only use on directories created by this run."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. Only use on directories created by this run."""
        self._file_system.deleteOnExit(self._location)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
