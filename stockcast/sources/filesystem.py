"""Helpers for small text files on Spark's configured file system. Nothing here deletes files."""

from __future__ import annotations

import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._entry(name))

    def has_folder(self, name: str) -> bool:
        """Return whether the folder contains a subfolder with this name."""
        return (
            self.has(name) and self._fs.getFileStatus(self._entry(name)).isDirectory()
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def count_files(self) -> int:
        """Count the data files at this path, which may be a single file, without fetching names."""
        n_files = self._fs.getContentSummary(
            self._hadoop_path(self.path)
        ).getFileCount()
        return n_files - self.has("_SUCCESS")

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes when a file or folder is rewritten or grows."""
        entry = self._entry(name)
        if not self._fs.exists(entry):
            return "missing"
        summary = self._fs.getContentSummary(entry)
        modified = self._fs.getFileStatus(entry).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified}"

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str) -> Any:
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
