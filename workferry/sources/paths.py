"""Path utilities for any Hadoop file system configured in the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import SparkSession


class SharedPath:
    """A fully qualified Hadoop path with basic metadata operations."""

    def __init__(self, spark: SparkSession, path: Location):
        sc = spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
        self.spark = spark
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def require_folder(self) -> SharedPath:
        """Return this path, or raise ``FileNotFoundError`` if it is not an existing folder."""
        if not self.is_folder():
            raise FileNotFoundError(f"no such folder: {self}")
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the folder is missing."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in matches)

    def make_folder(self) -> SharedPath:
        self._files.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty file if it does not exist. This is atomic on every file system."""
        self._files.createNewFile(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


Location = str | PathLike | SharedPath


class OwnedPath(SharedPath):
    """A uniquely named path created by the current run. Only these paths support deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_companion(self, suffix: str) -> None:
        """Delete the sidecar file that this run created at this path plus ``suffix``."""
        self._files.delete(self._path.suffix(suffix), False)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


@contextmanager
def temporary_folder(parent: SharedPath, prefix: str) -> Iterator[OwnedPath]:
    """Create a temporary folder under ``parent`` and delete it on exit, even after an error."""
    folder = OwnedPath(parent, prefix)
    folder.make_folder()
    try:
        yield folder
    finally:
        folder.remove()
