"""Lightweight file operations on any file system that the Spark session is configured for."""

import uuid
from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the same Hadoop file system that Spark's readers use.

    Intended for marker files, commit records and directory listings, never for table data.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> Self:
        child_path = copy(self)
        child_path._path = self._new_path(f"{self.uri}/{child}")
        child_path.uri = child_path._path.toString()
        return child_path

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of directory entries that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write the file in place, overwriting any existing content."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> "OwnPath":
        """Create a file atomically by renaming a temporary file. Fails if the path exists."""
        temp_path = SharedPath(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        temp_path.write_text(text)
        temp_path.move_to(self)
        return OwnPath(self._spark, self.uri)

    def unique_child(self, prefix: str) -> "OwnPath":
        """Return a unique child path that is private to the caller, without creating it."""
        return OwnPath(self._spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory. Fails if `target` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._new_path(f"{self.uri}/{pattern}")) or []


class OwnPath(SharedPath):
    """A file or directory that this application created and can therefore safely delete."""

    def remove(self) -> None:
        """Delete this path recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion when the application exits."""
        self._system.deleteOnExit(self._path)


def create_unique_folder(parent: SharedPath, prefix: str) -> OwnPath:
    """Create a uniquely named directory under `parent`."""
    directory = parent.unique_child(prefix)
    directory.make_folder()
    return directory
