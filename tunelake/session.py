"""Session settings, shared scratch space and small helpers for running Spark actions."""

from __future__ import annotations

import re
import secrets
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

T = TypeVar("T")

# A streaming query retains the settings it was started with.
STREAM_SETTINGS = {
    # Share compiled code across the sessions cloned by streaming queries.
    "spark.sql.artifact.isolation.enabled": "false",
    # No output depends on the watermark advancing, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # A backlog spans many windows, but each sketch is only a few kilobytes, so avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

SESSION_SETTINGS = {
    **STREAM_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps no statistics for the default INT96, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid listing all of a table's files when registering its partitions.
    "spark.sql.hive.gatherFastStats": "false",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE partition cached increments by data size instead of the shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A stream reuses a few hundred generated classes in every batch. Cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site per expression adds significant overhead to short micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. Master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    # Hadoop's committer stages files in a directory named after the attempt ID. A unique ID prevents this
    # process from committing files that a failed or concurrent process left in the same table.
    builder.config(
        "spark.hadoop.mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings not already set on the session for the duration of a `with` block."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


def new_shared_path(spark: SparkSession, label: str) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tunelake-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


class IterationCheckpointer:
    """Checkpoints each iteration to shared storage, so only one is recomputed after an executor failure.

    Writes alternate between two directories, so an iteration may read only the previous checkpoint.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = new_shared_path(spark, label)
        self._steps = 0
        self.metrics: dict[str, Any] = {}

    def store(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Write a checkpoint and read it back, collecting aggregates into `self.metrics` during the write."""
        path = f"{self._folder}/{self._steps % 2}"
        self._steps += 1
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        rows.write.mode("overwrite").parquet(path)
        self.metrics = observation.get if metrics else {}
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, so downstream joins are planned using its actual size."""
    return IterationCheckpointer(rows.sparkSession, label).store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all of them before raising the first error."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    with ExitStack() as stack:
        running = []
        for query in queries:
            stack.callback(query.stop)
            running.append(query)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
