"""Shared workflow for incremental jobs: read the watermark, determine the increment, load it, log the run.

A run can fail after writing its data but before logging it, so every load must be idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from tunelake.functions.clock import MICROSECOND, from_micros
from tunelake.operators.deliveries import DeliveryStats, collect_partition_stats
from tunelake.plans.run_log import Job, LoadResult, JobProgress, RunLog
from tunelake.session import run_concurrently
from tunelake.topics import Topic

logger = logging.getLogger(__name__)


class Source(Protocol):
    """A table that can be read by time range."""

    def exists(self) -> bool: ...

    def read_range(
        self, column: str, start: datetime | None, end: datetime | None
    ) -> DataFrame: ...


@dataclass(frozen=True)
class Feed:
    """A job input with its own watermark on the timestamp column `clock`.

    If `written_by` names the job that populates `clock`, only rows up to its last successful run
    are read. Parquet writes are not atomic, so later rows may belong to an incomplete run.

    If `behind` names another job that reads the same source, this feed never passes that job's
    watermark. If `may_end` is set, an increment ends at the last row matching that predicate.
    """

    job: Job
    topic: Topic
    source: Source
    clock: str
    written_by: Job | None = None
    behind: Job | None = None
    may_end: Column | None = None


@dataclass(frozen=True)
class Increment:
    """The rows of a feed with `after < clock <= through`, and delivery stats (`extent`) that cover them all."""

    feed: Feed
    after: datetime
    through: datetime
    extent: DeliveryStats

    @property
    def first_arrival(self) -> datetime:
        return self.extent.first_arrival

    @property
    def last_arrival(self) -> datetime:
        return self.extent.last_arrival

    @property
    def arrival_days(self) -> set[str]:
        return {offset_range.day for offset_range in self.extent.ranges}

    def rows(self) -> DataFrame:
        return self.feed.source.read_range(
            self.feed.clock, self.after + MICROSECOND, self.through
        )


def run_incremental_load(
    log: RunLog,
    feeds: Sequence[Feed],
    load_fn: Callable[[list[Increment]], Sequence[int]],
    before: datetime | None = None,
) -> list[LoadResult]:
    """Pass the feeds' new increments to `load_fn`, which returns a row count for each one.

    Feeds that are missing or have no new rows are skipped. If all are skipped, nothing is written
    or logged. Rows with timestamps at or after `before` are deferred to a later run. Errors are
    logged and re-raised, leaving the watermarks unchanged.
    """
    jobs = [feed.job for feed in feeds]
    try:
        positions = log.positions(
            job
            for feed in feeds
            for job in (feed.job, feed.written_by, feed.behind)
            if job
        )
        candidates = run_concurrently(
            log.spark,
            (partial(_find_increment, feed, positions, before) for feed in feeds),
        )
        increments = [increment for increment in candidates if increment]
        if not increments:
            return []
        jobs = [increment.feed.job for increment in increments]
        results = [
            LoadResult(
                increment.feed.job, increment.after, increment.through, row_count
            )
            for increment, row_count in zip(
                increments, load_fn(increments), strict=True
            )
        ]
        log.succeeded(results)
    except Exception as error:
        log.failed(jobs, error)
        raise
    for result in results:
        logger.info(
            "%s.%s loaded %d rows, through %s", *result.job, result.rows, result.through
        )
    return results


def _find_increment(
    feed: Feed, positions: dict[Job, JobProgress], before: datetime | None
) -> Increment | None:
    """Determine the increment's upper bound up front, so that rows arriving during the load are not skipped."""
    watermark = positions[feed.job].watermark
    upper_bounds = [before - MICROSECOND] if before else []
    if feed.written_by:
        upper_bounds.append(positions[feed.written_by].logged_at or watermark)
    if feed.behind:
        upper_bounds.append(positions[feed.behind].watermark)
    if any(bound <= watermark for bound in upper_bounds) or not feed.source.exists():
        return None
    pending_df = feed.source.read_range(
        feed.clock, watermark + MICROSECOND, min(upper_bounds, default=None)
    )
    eligible_ts = (
        col(feed.clock) if feed.may_end is None else when(feed.may_end, col(feed.clock))
    )
    partition_stats = collect_partition_stats(
        pending_df, unix_micros(F.max(eligible_ts)).alias("end")
    )
    end_times = [stats.end for stats in partition_stats if stats.end is not None]
    return (
        Increment(
            feed,
            watermark,
            from_micros(max(end_times)),
            DeliveryStats.of_groups(partition_stats),
        )
        if end_times
        else None
    )
