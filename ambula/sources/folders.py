"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def names(self) -> list[str]:
        """List the directory's entries, sorted by name."""
        path = self._path("")
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._path(name))

    def read_text(self, name: str) -> str:
        """Read a small text file fully into memory."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f".{uuid.uuid4().hex}.tmp")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(target_path.toString())


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[Folder]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    folder = Folder(spark, f"{parent}/ambula-work-{uuid.uuid4().hex}")
    folder._files.mkdirs(folder._path(""))
    try:
        yield folder
    finally:
        folder._files.delete(folder._path(""), True)
