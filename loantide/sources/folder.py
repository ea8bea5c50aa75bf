"""Helpers for managing small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper that resolves names relative to a root folder and never overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the root path is a file."""
        return self._files.isFile(self._root)

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._resolve(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths matching a glob pattern. Only wildcard segments require a directory listing."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._resolve(pattern)) or []
        ]

    def create_empty(self, name: str) -> None:
        """Create an empty marker file if it does not already exist."""
        self._files.createNewFile(self._resolve(name))

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders that the caller created."""
        self._files.delete(self._resolve(name), True)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        target_path = self._resolve(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise OSError(f"Could not create {target_path.toString()}")

    def _resolve(self, name: str):
        return self._hadoop_path(self._root, name)
