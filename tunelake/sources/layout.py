"""Physical table layout: partitioning and sort order within files."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod

from tunelake.functions.clock import timestamp_literal, utc_day, utc_month


@dataclass(frozen=True)
class PartitionColumn:
    """A partition column that is derived on write and hidden on read."""

    name: str
    type: str
    value: Callable[[], Column]
    day_of: str | None = None


def partition_by_day(column: str, name: str) -> PartitionColumn:
    """Partition by the UTC day of a timestamp column."""
    return PartitionColumn(name, "date", lambda: utc_day(column), day_of=column)


def partition_by_month(column: str, name: str) -> PartitionColumn:
    """Partition by the UTC month of a timestamp column."""
    return PartitionColumn(name, "string", lambda: utc_month(column))


def hash_bucket(column: Column | str, num_buckets: int) -> Column:
    """Return the zero-based hash bucket of a column's value."""
    return pmod(F.hash(column), lit(num_buckets))


@dataclass(frozen=True)
class Layout:
    """A table's partition columns, and the sort columns that enable data skipping.

    A partition's name is its values joined with slashes, e.g. `2025-03-15`.
    """

    partitioned_by: tuple[PartitionColumn, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.partitioned_by]

    def values(self) -> dict[str, Column]:
        """Return the expressions that derive the partition columns, keyed by column name."""
        return {column.name: column.value() for column in self.partitioned_by}

    def partition_name(self) -> Column:
        """Build a row's partition name from its partition columns."""
        return concat_ws("/", *self.names)

    def last_day(self, partition: str) -> str:
        """Return the latest date in a partition name."""
        column_values = zip(self.partitioned_by, partition.split("/"))
        return max(
            (value for column, value in column_values if column.type == "date"),
            default="",
        )

    def within(self, partitions: Collection[str]) -> Column:
        """Build a filter that prunes a scan to the named partitions."""
        return self.partition_name().isin(list(partitions))

    def time_range(
        self, column: str, start: datetime | None, end: datetime | None
    ) -> Column:
        """Build a filter for `start <= column <= end` that also prunes the column's day partitions."""
        day_cols = [
            col(partition.name)
            for partition in self.partitioned_by
            if partition.day_of == column
        ]
        condition = lit(True)
        for bound, compare in ((start, operator.ge), (end, operator.le)):
            if bound is not None:
                condition &= compare(col(column), timestamp_literal(bound))
                for day_col in day_cols:
                    condition &= compare(day_col, utc_day(timestamp_literal(bound)))
        return condition
