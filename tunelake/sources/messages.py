"""Streaming readers for raw topic messages, from Kafka or a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tunelake.topics import Topic

MESSAGE_COLUMNS = (
    "topic string, kafka_partition int, kafka_offset bigint, payload string, "
    "produced_at timestamp, ingested_at timestamp"
)


def kafka_options(
    servers: str, topic: Topic, max_rows_per_batch: int | None = None
) -> dict[str, str]:
    """Build Kafka options to read a topic from the earliest offset. The rate limit defers rows, never drops them."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic.name,
        "startingOffsets": "earliest",
    }
    if max_rows_per_batch:
        options["maxOffsetsPerTrigger"] = str(max_rows_per_batch)
    return options


def decode_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages. `ingested_at` is the batch timestamp, stable across retries."""
    return records.select(
        "topic",
        col("partition").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("produced_at"),
        current_timestamp().alias("ingested_at"),
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: Topic,
    max_rows_per_batch: int | None = None,
) -> DataFrame:
    """Stream a topic's messages from Kafka. Spark's Kafka connector must be on the classpath."""
    options = kafka_options(servers, topic, max_rows_per_batch)
    return decode_records(spark.readStream.format("kafka").options(**options).load())


def read_landing(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a topic's messages from Parquet files with `MESSAGE_COLUMNS`. Files must land in ingestion order."""
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    messages = (
        spark.readStream.schema(MESSAGE_COLUMNS).options(**options).parquet(folder)
    )
    return messages.filter(col("topic") == topic.name)
