"""Column expressions and Spark helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

T = TypeVar("T")


def whole_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, treating null as empty and replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def row_identity() -> Column:
    """Return a non-null composite key that sorts by `doc_id` and distinguishes texts with null or duplicate IDs."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def task_count(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast plain, fixed-size arguments and return a getter that caches `factory(*args)` per worker process.

    Workers retain broadcast values between tasks, so the instance and its warmed-up state are reused.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create
