"""Streaming state persisted between micro-batches as Parquet alongside the checkpoint.

Most streams here use this instead of Spark's state store. They must first deduplicate by earliest
arrival with no time limit, which `dropDuplicates` can't do. Batch operators can also split a hot
key across tasks, whereas a stateful operator sends it to a single task.

State directories are rotated. A batch never writes to a directory it reads, so it is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake.operators.frames import create_empty_df, union_all


@dataclass(frozen=True)
class OverwriteState:
    """State that each batch overwrites in full. Suited to small state, such as open windows."""

    name: str
    columns: str

    def read(
        self, spark: SparkSession, checkpoint_dir: str, batch_id: int
    ) -> DataFrame:
        """Read the state as of the start of the given batch."""
        return self._load(spark, checkpoint_dir, self._folders(batch_id))

    def write(self, checkpoint_dir: str, batch_id: int, df: DataFrame) -> None:
        path = self._path(checkpoint_dir, self._folders(batch_id + 1)[-1])
        df.to(StructType.fromDDL(self.columns)).write.mode("overwrite").parquet(path)

    def _folders(self, num_batches: int) -> list[str]:
        """Return the state directories after `num_batches` batches, with the most recently written last."""
        return [str(num_batches % 2)] if num_batches else []

    def _load(
        self, spark: SparkSession, checkpoint_dir: str, folders: list[str]
    ) -> DataFrame:
        if not folders:
            return create_empty_df(spark, StructType.fromDDL(self.columns))
        return spark.read.schema(self.columns).parquet(
            *(self._path(checkpoint_dir, folder) for folder in folders)
        )

    def _path(self, checkpoint_dir: str, folder: str) -> str:
        return f"{checkpoint_dir}/tables/{self.name}/{folder}"


@dataclass(frozen=True)
class AppendState(OverwriteState):
    """State that each batch appends to. Suited to large, slowly changing state.

    Reads may return multiple rows per key. Compaction is tiered: every `fold_every` appends, `fold`
    compacts them to one row per key, and every `fold_every` compacted outputs are compacted again,
    so old rows are rarely rewritten.
    """

    fold: Callable[[DataFrame], DataFrame]
    fold_every: int = 8

    def write(self, checkpoint_dir: str, batch_id: int, df: DataFrame) -> None:
        retained_folders = self._folders(batch_id + 1)
        if folders_to_compact := [
            folder
            for folder in self._folders(batch_id)
            if folder not in retained_folders
        ]:
            df = self.fold(
                union_all(
                    [
                        self._load(df.sparkSession, checkpoint_dir, folders_to_compact),
                        df,
                    ]
                )
            )
        super().write(checkpoint_dir, batch_id, df)

    def _folders(self, num_batches: int, level: int = 0) -> list[str]:
        num_compactions, num_uncompacted = divmod(num_batches, self.fold_every)
        compacted_folders = (
            self._folders(num_compactions, level + 1) if num_compactions else []
        )
        return compacted_folders + [
            f"{level}-{index}" for index in range(num_uncompacted)
        ]
