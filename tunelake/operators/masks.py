"""Sets of messages from one Kafka topic, encoded as offset bitmasks.

Offsets are nearly consecutive, so one row of `MASK_COLUMNS` encodes up to 64 messages. Offsets are
packed map-side, which makes a set much cheaper to shuffle, store or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count,
    expr,
    shiftright,
)

from tunelake.operators.frames import union_all
from tunelake.operators.skew import MAX_BROADCAST_ROWS
from tunelake.session import new_shared_path

WORD_BITS = 6
WORD_KEY = ["kafka_partition", "word"]
MASK_COLUMNS = "kafka_partition int, word bigint, bits bigint"


def build_offset_masks(messages: DataFrame) -> DataFrame:
    """Encode the Kafka partitions and offsets of the input rows as bitmasks."""
    return merge_masks(
        messages.withColumns({"word": _word_index(), "bits": _offset_bit()})
    )


def merge_masks(masks: DataFrame) -> DataFrame:
    """Merge masks with bitwise OR into one row per Kafka partition and word."""
    return masks.groupBy(*WORD_KEY).agg(bit_or("bits").alias("bits"))


def intersect_masks(masks: DataFrame, other_masks: DataFrame) -> DataFrame:
    """Return masks for the messages present in both inputs."""
    return _combine_masks(masks, other_masks, bit_or("others"))


def subtract_masks(masks: DataFrame, other_masks: DataFrame) -> DataFrame:
    """Return masks for the messages in `masks` but not in `other_masks`."""
    return _combine_masks(masks, other_masks, bitwise_not(bit_or("others")))


def materialize_masks(
    masks: DataFrame,
    path: str | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Materialize masks to a new directory. Small results are broadcast, so filtering by them avoids a shuffle."""
    spark = masks.sparkSession
    observation = Observation()
    path = path or new_shared_path(spark, "masks")
    masks.observe(observation, count("*").alias("words")).write.parquet(path)
    stored = spark.read.schema(masks.schema).parquet(path)
    return (
        broadcast(stored) if observation.get["words"] <= max_broadcast_rows else stored
    )


def filter_in_masks(df: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the rows whose Kafka partition and offset are in `masks`."""
    return _join_masks(df, masks, "left_semi")


def filter_not_in_masks(df: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the rows whose Kafka partition and offset are not in `masks`."""
    return _join_masks(df, masks, "left_anti")


def has_null_message_key() -> Column:
    """Return whether the Kafka partition or offset is null. Such rows never match a mask."""
    return col("kafka_partition").isNull() | col("kafka_offset").isNull()


def _combine_masks(
    masks: DataFrame, other_masks: DataFrame, filter_bits: Column
) -> DataFrame:
    combined = union_all(
        [masks, other_masks.withColumnRenamed("bits", "others")]
    ).fillna(0, ["bits", "others"])
    return (
        combined.groupBy(*WORD_KEY)
        .agg(bit_or("bits").bitwiseAND(filter_bits).alias("bits"))
        .filter("bits != 0")
    )


def _join_masks(df: DataFrame, masks: DataFrame, how: str) -> DataFrame:
    words = masks.select(*WORD_KEY, "bits").toDF("_partition", "_word", "_bits")
    word_matches = (_word_index() == col("_word")) & (
        col("kafka_partition") == col("_partition")
    )
    return df.join(
        words, word_matches & (col("_bits").bitwiseAND(_offset_bit()) != 0), how
    )


def _word_index() -> Column:
    return shiftright("kafka_offset", WORD_BITS)


def _offset_bit() -> Column:
    return expr(f"shiftleft(1L, int(pmod(kafka_offset, {1 << WORD_BITS})))")
