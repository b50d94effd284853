"""The run history table, which serves as both the audit log and the watermark store for incremental jobs."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, unix_micros, when

from tunelake.functions.clock import from_micros, timestamp_literal
from tunelake.operators.frames import create_local_df
from tunelake.sources.lakehouse import RUN_HISTORY_COLUMNS, Lakehouse

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Initial watermark for jobs with no successful run.
DEFAULT_WATERMARK = datetime(1900, 2, 3, tzinfo=UTC)

_LOGGED_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
_RECENT_DAYS = 2

# Spark jobs in the same process share a temporary output directory, so appends must be serialized.
_APPEND_LOCK = threading.Lock()


class Job(NamedTuple):
    """A job's identifier in the run history."""

    bucket: str
    name: str


class JobProgress(NamedTuple):
    """A job's watermark and when it was logged; `logged_at` is None until the first successful run."""

    watermark: datetime
    logged_at: datetime | None


class LoadResult(NamedTuple):
    """A completed load covering the time range from `after` (exclusive) to `through` (inclusive)."""

    job: Job
    after: datetime
    through: datetime
    rows: int


def get_latest_watermarks(
    history_df: DataFrame, default: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Return each job's watermark from its latest successful run with a valid `max_timestamp`.

    The latest run takes precedence even if an earlier one has a higher watermark, so an operator
    can rewind a job by appending a row.
    """
    watermark = _parse_logged_time("max_timestamp")
    valid_progress = when(
        (col("status") == SUCCESS) & watermark.isNotNull(),
        struct(col("processed_at").alias("logged_at"), watermark.alias("watermark")),
    )
    return (
        history_df.groupBy("bucket_name", "table_name")
        .agg(F.max(valid_progress).alias("last"))
        .select(
            "bucket_name",
            "table_name",
            coalesce("last.watermark", timestamp_literal(default)).alias("watermark"),
            "last.logged_at",
            col("last").isNull().alias("is_default"),
        )
    )


class RunLog:
    """Reads and writes the run history of a lakehouse. Errors are raised, never replaced by defaults."""

    def __init__(
        self, lake: Lakehouse, default_watermark: datetime = DEFAULT_WATERMARK
    ):
        self.spark = lake.spark
        self._table = lake.run_history
        self._default = default_watermark

    def positions(self, jobs: Iterable[Job]) -> dict[Job, JobProgress]:
        """Return each job's progress. Older partitions are read only for jobs missing from recent ones."""
        jobs = set(jobs)
        partitions = self._table.partitions()
        progress_by_job: dict[Job, JobProgress] = {}
        for batch in (partitions[-_RECENT_DAYS:], partitions[:-_RECENT_DAYS]):
            if batch and jobs - progress_by_job.keys():
                # Daily partitions hold only one row per run, so the recent ones need one task and no shuffle.
                history_df = self._table.read_partitions(batch).coalesce(
                    math.ceil(len(batch) / _RECENT_DAYS)
                )
                progress_by_job |= self._look_up(
                    history_df, jobs - progress_by_job.keys()
                )
        return {
            job: progress_by_job.get(job, JobProgress(self._default, None))
            for job in jobs
        }

    def succeeded(self, results: Iterable[LoadResult]) -> None:
        """Log successful loads in a single write, so their watermarks advance together."""
        self._append(
            (
                *result.job,
                _text(result.after),
                _text(result.through),
                result.rows,
                SUCCESS,
                None,
            )
            for result in results
        )

    def failed(self, jobs: Iterable[Job], error: Exception) -> None:
        self._append(
            (*job, None, None, 0, FAILED, f"{type(error).__name__}: {error}")
            for job in jobs
        )

    def _append(self, entries: Iterable[tuple]) -> None:
        now = datetime.now(UTC)
        entries_df = create_local_df(
            self.spark, ((*entry, now) for entry in entries), RUN_HISTORY_COLUMNS
        )
        with _APPEND_LOCK:
            self._table.append(entries_df.coalesce(1), rebalance=False)

    @staticmethod
    def _look_up(history_df: DataFrame, jobs: set[Job]) -> dict[Job, JobProgress]:
        buckets, names = zip(*jobs)
        job_history_df = history_df.filter(
            col("bucket_name").isin(*buckets) & col("table_name").isin(*names)
        )
        rows = (
            get_latest_watermarks(job_history_df)
            .filter(~col("is_default"))
            .select(
                "bucket_name",
                "table_name",
                unix_micros("watermark"),
                unix_micros("logged_at"),
            )
            .collect()
        )
        return {
            Job(bucket, name): JobProgress(
                from_micros(watermark), from_micros(logged_at)
            )
            for bucket, name, watermark, logged_at in rows
            if (bucket, name) in jobs
        }


def _text(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).replace(tzinfo=None).isoformat(" ", "microseconds")


def _parse_logged_time(column: str) -> Column:
    """Parse a logged UTC timestamp. Run histories also contain '', '0' and 'None', which parse to null."""
    return when(
        col(column).rlike(_LOGGED_TIME_PATTERN),
        concat(column, lit("Z")).try_cast("timestamp"),
    )
