"""Trial runs of ingestion: from raw messages to bronze and the dead-letter tables."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunelake.functions.clock import HOUR, timestamp_literal
from tunelake.operators.deliveries import MESSAGE_KEY
from tunelake.operators.frames import union_labelled
from tunelake.plans.bronze import load_bronze
from tunelake.plans.dead_letters import replay_dead_letters, get_replay_outcomes
from tunelake.queries import trial
from tunelake.session import run_concurrently
from tunelake.topics import (
    ACCOUNT_TOPICS,
    ACTIVITY_TOPICS,
    LISTENS,
    LOGINS,
    PAGE_VIEWS,
    STATUS_CHANGES,
)

DEVICE_TYPE_ADDED_AT = datetime(2025, 4, 2, tzinfo=UTC)


def stream_topics_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listens and page views into bronze, with restarts, and return every valid delivery."""
    lake = trial.create_trial_lakehouse(spark)
    trial.stream_into_bronze(
        lake, trial.read_raw_messages(spark, data_dir), ACTIVITY_TOPICS
    )
    return trial.read_topic_tables(lake.bronze, (PAGE_VIEWS, LISTENS))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listens and page views, and return the malformed payloads from the dead-letter tables."""
    lake = trial.create_trial_lakehouse(spark)
    trial.stream_into_bronze(
        lake, trial.read_raw_messages(spark, data_dir), ACTIVITY_TOPICS
    )
    dead_letters = trial.read_topic_tables(lake.dead_letters, ACTIVITY_TOPICS)
    return dead_letters.select("topic", *MESSAGE_KEY, "ingested_at", "corrupt_record")


def account_topics_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logins and status changes into bronze, each with its own schema."""
    lake = trial.create_trial_lakehouse(spark)
    trial.stream_into_bronze(
        lake, trial.read_raw_messages(spark, data_dir), ACCOUNT_TOPICS
    )
    return trial.read_topic_tables(lake.bronze, (STATUS_CHANGES, LOGINS))


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, declared_at: datetime = DEVICE_TYPE_ADDED_AT
) -> DataFrame:
    """Load listens before and after adding `device_type` to the schema. Older rows read null without a rewrite."""
    lake = trial.create_trial_lakehouse(spark)
    messages = trial.read_raw_messages(spark, data_dir)
    evolved_topic = LISTENS.with_field("device_type", "string")
    is_before_change = col("ingested_at") < timestamp_literal(declared_at)
    load_bronze(lake, messages.filter(is_before_change), LISTENS)
    load_bronze(lake, messages.filter(~is_before_change), evolved_topic)
    output_columns = [
        "ingested_at",
        "user_id",
        "artist",
        "song",
        "duration",
        "device_type",
    ]
    return lake.bronze(evolved_topic).read().select(*MESSAGE_KEY, *output_columns)


def dlq_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters, and return each malformed message's outcome with its repaired values."""
    lake = trial.create_trial_lakehouse(spark)
    trial.load_into_bronze(
        lake, trial.read_raw_messages(spark, data_dir), ACTIVITY_TOPICS
    )
    run_concurrently(
        spark, (partial(replay_dead_letters, lake, topic) for topic in ACTIVITY_TOPICS)
    )
    outcomes = union_labelled(
        {topic.name: get_replay_outcomes(lake, topic) for topic in ACTIVITY_TOPICS}
    )
    return outcomes.select(
        "topic", *MESSAGE_KEY, "outcome", "ts", "session_id", "user_id", "duration"
    )
