"""Parse raw messages into typed bronze rows and dead letters. Streaming and batch loads share the parser."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tunelake.functions.payloads import CORRUPT_RECORD_COLUMN, parse_typed_fields
from tunelake.operators.deliveries import MESSAGE_KEY
from tunelake.plans.incremental import Feed
from tunelake.plans.run_log import Job
from tunelake.session import cached, run_concurrently
from tunelake.sources.checkpoints import BATCH_ID
from tunelake.sources.lakehouse import Lakehouse
from tunelake.topics import Topic


def filter_by_topic(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return the raw messages for the given topic."""
    return messages.filter(col("topic") == topic.name)


def parse_messages(messages: DataFrame, topic: Topic) -> DataFrame:
    """Parse each payload into the topic's declared fields, keeping malformed payloads in `corrupt_record`.

    A payload is valid if it is null, blank, or a JSON object whose declared fields match their types.
    """
    return messages.withColumn("parsed", parse_typed_fields(topic.fields)).select(
        *(col(f"parsed.`{field.key}`").alias(field.column) for field in topic.fields),
        *MESSAGE_KEY,
        "ingested_at",
        when(col(f"parsed.{CORRUPT_RECORD_COLUMN}").isNotNull(), col("payload")).alias(
            "corrupt_record"
        ),
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("corrupt_record").isNull()).drop("corrupt_record")


def filter_corrupt_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("corrupt_record").isNotNull())


def load_bronze(lake: Lakehouse, messages: DataFrame, topic: Topic) -> tuple[int, int]:
    """Append a batch to the topic's bronze and dead-letter tables. Return the valid and corrupt row counts."""
    with cached(parse_messages(filter_by_topic(messages, topic), topic)) as parsed_df:
        append_tasks = (
            partial(lake.bronze(topic).prepare().append, filter_valid_rows(parsed_df)),
            partial(
                lake.dead_letters(topic).prepare().append,
                filter_corrupt_rows(parsed_df),
            ),
        )
        valid_count, corrupt_count = run_concurrently(lake.spark, append_tasks)
    return valid_count, corrupt_count


def ingestion_stream_name(topic: Topic) -> str:
    """Return the name of the stream that writes to a topic's bronze table."""
    return f"bronze_{topic.name}"


def bronze_feed(lake: Lakehouse, topic: Topic, job: Job) -> Feed:
    """Build a job's input feed from a topic's bronze table.

    A retried micro-batch keeps its original ingestion time, so while a batch is uncommitted, the
    watermark may only advance through the batches before it.
    """
    table = lake.bronze(topic)
    uncommitted_batch_id = lake.checkpoint(
        ingestion_stream_name(topic)
    ).unfinished_batch()
    if uncommitted_batch_id is None:
        return Feed(job, topic, table, "ingested_at")
    is_committed = (
        col(BATCH_ID) < uncommitted_batch_id
        if BATCH_ID in table.read().columns
        else lit(False)
    )
    return Feed(job, topic, table, "ingested_at", may_end=is_committed)
