"""Deduplication of Kafka message deliveries.

The broker provides at-least-once delivery. Within a topic, a message is identified by its partition
and offset, and `ingested_at` distinguishes its deliveries.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, unix_micros

from tunelake.functions.clock import from_micros, utc_day
from tunelake.operators.frames import union_all
from tunelake.operators.masks import (
    WORD_BITS,
    filter_in_masks,
    intersect_masks,
    build_offset_masks,
    filter_not_in_masks,
    materialize_masks,
)
from tunelake.operators.ranking import first_row, last_row
from tunelake.operators.skew import MAX_BROADCAST_ROWS
from tunelake.session import new_shared_path
from tunelake.sources.paths import ScratchFolder, StoragePath

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["ingested_at", *MESSAGE_KEY]
EVENT_ORDER = ["ts", "item_in_session", *MESSAGE_KEY]

# Spark sorts by a prefix of the first key and compares full rows only on ties. Offsets rarely tie, so they go first.
OFFSET_ORDER = ["kafka_offset", "kafka_partition"]

SMALL_ROW_THRESHOLD = 500_000


def get_latest_deliveries(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate messages, keeping the latest delivery of each.

    If `columns` are given, only those, the message key and `ingested_at` are read and shuffled. Each
    map task emits one row per message, so heavily redelivered messages don't cause skew.
    """
    return last_row(_prune_columns(deliveries, columns), OFFSET_ORDER, ["ingested_at"])


def get_earliest_deliveries(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate messages, keeping the earliest delivery of each. See `get_latest_deliveries` for `columns`."""
    return first_row(_prune_columns(deliveries, columns), OFFSET_ORDER, ["ingested_at"])


class DeduplicatedMessages(NamedTuple):
    """The latest delivery of each message (`every`) and the subset not already stored (`new`)."""

    every: DataFrame
    new: DataFrame


@contextmanager
def deduplicated(
    deliveries: DataFrame,
    stored: DataFrame | None = None,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    extent: DeliveryStats | None = None,
    few_rows: int = SMALL_ROW_THRESHOLD,
    scratch: str | None = None,
) -> Iterator[DeduplicatedMessages]:
    """Yield each message's latest delivery, valid within the `with` block. `new` excludes messages in `stored`.

    This is cheaper than `get_latest_deliveries` for wide rows. The stats in `extent`, computed if omitted,
    bound the number of offset bitmasks. If the masks are small enough to broadcast (up to about 60 million
    consecutive messages), a key-only scan finds the duplicates, and only their rows are shuffled and sorted.
    Otherwise all rows are shuffled, as they are for inputs of at most `few_rows`, where the scan would cost more.

    The duplicate masks are written to a temporary directory under `scratch`, or the shared directory by default.
    A query broadcasts file-backed masks once, but would rebroadcast cached ones for each join, with one task
    per shuffle partition.
    """
    stored_masks = (
        None
        if stored is None
        else intersect_masks(build_offset_masks(stored), build_offset_masks(deliveries))
    )
    extent = extent or compute_delivery_stats(deliveries)
    if extent.deliveries <= few_rows or extent.most_masks > broadcast_rows:
        latest = get_latest_deliveries(deliveries)
        yield DeduplicatedMessages(
            latest,
            (
                latest
                if stored_masks is None
                else filter_not_in_masks(latest, stored_masks)
            ),
        )
        return
    spark = deliveries.sparkSession
    scratch_dir = ScratchFolder(
        StoragePath(spark, scratch or new_shared_path(spark, "repeated"))
    )
    try:
        masks = build_offset_masks(
            deliveries.groupBy(*OFFSET_ORDER).count().filter(col("count") > 1)
        )
        duplicate_masks = materialize_masks(masks, str(scratch_dir), broadcast_rows)
        latest = union_all(
            [
                filter_not_in_masks(deliveries, duplicate_masks),
                get_latest_deliveries(filter_in_masks(deliveries, duplicate_masks)),
            ]
        )
        yield DeduplicatedMessages(
            latest,
            (
                latest
                if stored_masks is None
                else filter_not_in_masks(latest, broadcast(stored_masks))
            ),
        )
    finally:
        scratch_dir.remove()


def _prune_columns(
    deliveries: DataFrame, columns: tuple[Column | str, ...]
) -> DataFrame:
    return deliveries.select(*ARRIVAL_ORDER, *columns) if columns else deliveries


class OffsetRange(NamedTuple):
    """The minimum and maximum offset ingested from a Kafka partition on one UTC day."""

    day: str
    partition: int
    low: int
    high: int


@dataclass(frozen=True)
class DeliveryStats:
    """Summary statistics for a set of deliveries: offset ranges, row count and ingestion time range."""

    ranges: tuple[OffsetRange, ...]
    deliveries: int
    first_arrival: datetime | None
    last_arrival: datetime | None

    @classmethod
    def of_groups(cls, partition_stats: Sequence[Row]) -> DeliveryStats:
        """Combine the rows returned by `collect_partition_stats`."""
        return cls(
            ranges=tuple(
                OffsetRange(row.day, row.kafka_partition, row.low, row.high)
                for row in partition_stats
            ),
            deliveries=sum(row.deliveries for row in partition_stats),
            first_arrival=min(
                (from_micros(row.first_arrival) for row in partition_stats),
                default=None,
            ),
            last_arrival=max(
                (from_micros(row.last_arrival) for row in partition_stats), default=None
            ),
        )

    @cached_property
    def offsets(self) -> dict[int, tuple[int, int]]:
        """The minimum and maximum offset of each partition across all days."""
        return merge_ranges_by_key((r.partition, r.low, r.high) for r in self.ranges)

    @property
    def most_masks(self) -> int:
        num_words = sum(
            (high >> WORD_BITS) - (low >> WORD_BITS) + 1
            for low, high in self.offsets.values()
        )
        return min(num_words, self.deliveries)

    def covers(self, column: str = "kafka_offset", shift: int = 0) -> Column:
        """Build a predicate for these offset ranges that can be pushed down to Parquet statistics.

        Use `shift` when the column stores offsets right-shifted by that many bits.
        """
        predicates = (
            f"(kafka_partition = {partition} AND {column} >= {low >> shift} AND {column} <= {high >> shift})"
            for partition, (low, high) in self.offsets.items()
        )
        return expr(" OR ".join(predicates) or "false")


def compute_delivery_stats(deliveries: DataFrame) -> DeliveryStats:
    return DeliveryStats.of_groups(collect_partition_stats(deliveries))


def collect_partition_stats(deliveries: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one row of stats per day and Kafka partition, computing any `extra_aggs` in the same pass."""
    return (
        deliveries.groupBy(utc_day("ingested_at").alias("day"), "kafka_partition")
        .agg(
            F.min("kafka_offset").alias("low"),
            F.max("kafka_offset").alias("high"),
            count("*").alias("deliveries"),
            unix_micros(F.min("ingested_at")).alias("first_arrival"),
            unix_micros(F.max("ingested_at")).alias("last_arrival"),
            *extra_aggs,
        )
        .withColumn("day", col("day").cast("string"))
        .collect()
    )


def merge_ranges_by_key(ranges: Iterable[tuple[Hashable, int, int]]) -> dict:
    """Merge (key, low, high) tuples into the smallest enclosing range for each key."""
    merged = {}
    for key, low, high in ranges:
        old_low, old_high = merged.get(key, (low, high))
        merged[key] = (min(low, old_low), max(high, old_high))
    return merged
