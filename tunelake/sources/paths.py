"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its warehouse."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[StoragePath]:
        """List the directory's entries, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            self / status.getPath().getName()
            for status in self._files.listStatus(self._path)
        ]

    def usage(self) -> tuple[int, int]:
        """Return the number of files under the directory and their total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_json(self) -> dict | None:
        """Read JSON metadata that can be rebuilt from the data. Return None if it is missing or partially written."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None


class ScratchFolder(StoragePath):
    """A randomly named temporary directory for its creator to clean up. No other path type supports deletion."""

    def __init__(self, parent: StoragePath):
        super().__init__(parent._spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
