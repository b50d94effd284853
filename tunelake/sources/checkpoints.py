"""Streaming checkpoint locations and batch progress."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tunelake.sources.paths import StoragePath

# Column that identifies the micro-batch a row belongs to.
BATCH_ID = "_batch_id"


@dataclass(frozen=True)
class Checkpoint:
    """A stream's checkpoint directory. Spark logs each batch to `offsets` before it runs and `commits` after."""

    spark: SparkSession
    folder: str

    @property
    def location(self) -> str:
        """The checkpoint subdirectory managed by Spark."""
        return f"{self.folder}/spark"

    def finished_batches(self) -> int:
        return self._logged("commits")

    def unfinished_batch(self) -> int | None:
        """Return the ID of the uncommitted batch, if any. It is either running or will be retried on restart."""
        committed_count = self.finished_batches()
        return committed_count if self._logged("offsets") > committed_count else None

    def _logged(self, log_name: str) -> int:
        files = StoragePath(self.spark, f"{self.location}/{log_name}").children()
        return max(
            (int(file.name) + 1 for file in files if file.name.isdigit()), default=0
        )
