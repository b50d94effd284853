"""Read-only archive source: a directory that stores each table as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tunelake.sources.layout import Layout
from tunelake.sources.paths import StoragePath
from tunelake.topics import Topic


@dataclass
class ArchivedTable:
    """An archived table that incremental jobs can read in place, like a lakehouse table."""

    spark: SparkSession
    folder: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/{self.name}.parquet"

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def exists(self) -> bool:
        return StoragePath(self.spark, self.path).exists()

    def read_range(
        self, column: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read rows where `start <= column <= end`. Pass None to leave either side unbounded."""
        return self.rows.filter(Layout().time_range(column, start, end))


def read_table(spark: SparkSession, archive_dir: str, name: str) -> DataFrame:
    return ArchivedTable(spark, archive_dir, name).rows


def read_topics(
    spark: SparkSession, archive_dir: str, topics: Iterable[Topic]
) -> dict[str, DataFrame]:
    """Read the archived bronze tables for the given topics, keyed by topic name."""
    return {topic.name: read_table(spark, archive_dir, topic.name) for topic in topics}
