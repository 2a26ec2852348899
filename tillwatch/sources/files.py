"""Folder and marker file utilities for the cluster's shared file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves consistently across nodes."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def make_folder(self) -> SharedPath:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)
        return self

    def make_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        self._system.deleteOnExit(folder._path)
        return folder

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries in this folder that match the glob ``pattern``."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def rename(self, target: SharedPath) -> None:
        """Move this file or folder to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def write_once(self, text: str) -> None:
        """Write this file atomically if it does not already exist."""
        if self.exists():
            return
        temp_path = (
            SharedPath(self._spark, self._path.getParent().toString())
            / f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
