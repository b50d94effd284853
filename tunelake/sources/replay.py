"""Replay archived deliveries as streams, to reprocess history with the jobs that handle live traffic."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import from_micros, timestamp_literal
from tunelake.operators.frames import union_all
from tunelake.session import await_streams, run_concurrently, new_shared_path
from tunelake.sources.paths import ScratchFolder, StoragePath

MIN_BATCHES = 3
MAX_ROWS_PER_BATCH = 1_000_000_000

# Only a few tasks write each batch of a time-ordered archive. Small row groups let all tasks read it in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


class Replay:
    """Replays archives as file streams in `ingested_at` order. Use it as a context manager.

    All archives are split at the same timestamps into batches of roughly equal size. Rows with the same
    `ingested_at` stay in one batch, even if that exceeds `max_rows_per_batch`. Each batch is a directory
    of multiple files, so it is written and read in parallel.

    By default, batches go to a temporary directory that is deleted on exit. If `inbox` is set, they are
    retained there, as in a broker, and a later replay to the same inbox publishes only newer rows.
    """

    def __init__(
        self,
        archives: Mapping[str, DataFrame],
        min_batches: int = MIN_BATCHES,
        max_rows_per_batch: int = MAX_ROWS_PER_BATCH,
        inbox: str | None = None,
    ):
        self._spark = next(iter(archives.values())).sparkSession
        self._folder = ScratchFolder(
            StoragePath(self._spark, new_shared_path(self._spark, "replay"))
        )
        self._released = (
            StoragePath(self._spark, inbox) if inbox else self._folder / "released"
        )
        self._archives = {
            name: self._unreleased(name, df) for name, df in archives.items()
        }
        self._cuts = self._choose_cuts(min_batches, max_rows_per_batch)

    def __enter__(self) -> Replay:
        run_concurrently(
            self._spark, (partial(self._split, name) for name in self._archives)
        )
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame for the named archive."""
        reader = self._spark.readStream.schema(self._archives[name].schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            str(self._inbox(name))
        )

    def run(self, start_queries: Callable[[], Iterable[StreamingQuery]]) -> None:
        """Publish the batches one at a time, calling `start_queries` after each.

        `start_queries` must start queries that stop after processing all available data. They then resume
        from their checkpoints for every batch and never read a partially published one.
        """
        for batch in self._cuts:
            for name in self._archives:
                staged_path = self._folder / f"waiting/{name}/batch={batch}"
                if staged_path.exists():
                    staged_path.move_to(self._inbox(name) / str(batch))
            await_streams(start_queries())

    def _inbox(self, name: str) -> StoragePath:
        return self._released / name

    def _unreleased(self, name: str, df: DataFrame) -> DataFrame:
        published = [int(batch.name) for batch in self._inbox(name).children()]
        return (
            df.filter(
                col("ingested_at") > timestamp_literal(from_micros(max(published)))
            )
            if published
            else df
        )

    def _choose_cuts(self, num_batches: int, max_rows: int) -> list[int]:
        """Return each batch's latest `ingested_at` in microseconds, also used as its name. Never empty."""
        timestamps = union_all(
            df.select(unix_micros("ingested_at").alias("at"))
            for df in self._archives.values()
        )
        quantiles = [batch / num_batches for batch in range(1, num_batches + 1)]
        count, cutoffs = timestamps.agg(
            F.count("*"), percentile_approx("at", quantiles, 100 * num_batches)
        ).first()
        if count > num_batches * max_rows:
            return self._choose_cuts(math.ceil(count / max_rows), max_rows)
        return sorted(set(cutoffs or [0]))

    def _split(self, name: str) -> None:
        cutoffs = lit(self._cuts).cast("array<bigint>")
        batch = cutoffs[
            size(F.filter(cutoffs, lambda cutoff: cutoff < unix_micros("ingested_at")))
        ]
        writer = (
            self._archives[name]
            .withColumn("batch", batch)
            .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        )
        writer.partitionBy("batch").parquet(f"{self._folder}/waiting/{name}")
        self._inbox(name).make_folder()
