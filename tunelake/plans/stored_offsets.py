"""Offset index for finding messages already in silver without scanning every partition.

A JSON sidecar file per table records the offset ranges of each ingestion day. Ranges are extended before rows are
written, so they always cover the stored data. Unindexed days, such as those of an adopted table, are scanned once.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tunelake.operators.deliveries import (
    DeliveryStats,
    OffsetRange,
    compute_delivery_stats,
    merge_ranges_by_key,
)
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.paths import StoragePath
from tunelake.topics import Topic


def register_pending_deliveries(
    lake: Lakehouse, topic: Topic, pending_stats: DeliveryStats
) -> DataFrame | None:
    """Add the pending offset ranges to the index and return the silver rows they may duplicate.

    Returns None if no indexed range overlaps. Every job must call this before appending to an existing day.
    """
    table = lake.silver(topic)
    index_path = StoragePath(
        lake.spark, f"{lake.root}/silver/_offsets/{topic.name}.json"
    )
    ranges = [
        OffsetRange(*entry)
        for entry in (index_path.read_json() or {}).get("ranges", ())
    ]
    if unindexed_days := {
        partition.split("/")[0] for partition in table.partitions()
    } - {r.day for r in ranges}:
        ranges += compute_delivery_stats(
            table.prepare(unindexed_days).read(_is_ingested_on(unindexed_days))
        ).ranges

    merged = merge_ranges_by_key(
        ((r.day, r.partition), r.low, r.high) for r in (*ranges, *pending_stats.ranges)
    )
    index_path.write_text(
        json.dumps({"ranges": [[*key, *bounds] for key, bounds in merged.items()]})
    )
    days = {
        day
        for day, partition, low, high in ranges
        if (pending_range := pending_stats.offsets.get(partition))
        and low <= pending_range[1]
        and pending_range[0] <= high
    }
    return (
        table.prepare(days).read(_is_ingested_on(days) & pending_stats.covers())
        if days
        else None
    )


def _is_ingested_on(days: Collection[str]) -> Column:
    return col("ingested_day").isin([date.fromisoformat(day) for day in days])
