"""Bronze-to-silver load: one typed, masked row per message, with PII stored separately in the vault."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tunelake import __version__
from tunelake.functions.clock import from_epoch_ms, timestamp_literal
from tunelake.functions.masking import (
    PII_COLUMNS,
    mask_coordinate,
    mask_zip,
    pseudonymize_user_id,
)
from tunelake.operators.deliveries import DeduplicatedMessages, deduplicated
from tunelake.plans.bronze import bronze_feed
from tunelake.plans.incremental import Feed, Increment, Source, run_incremental_load
from tunelake.plans.run_log import Job, LoadResult, RunLog
from tunelake.plans.stored_offsets import register_pending_deliveries
from tunelake.plans.vault import get_latest_identities, upsert_vault
from tunelake.session import run_concurrently
from tunelake.sources.lakehouse import Lakehouse
from tunelake.topics import ACTIVITY_TOPICS, Topic


@dataclass(frozen=True)
class Lineage:
    """The run ID and processing time recorded on silver rows."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    processed_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, df: DataFrame, topic: Topic) -> DataFrame:
        return df.withColumns(
            {
                "_from_bucket": lit(topic.name),
                "_processed_by": lit(f"tunelake {__version__}"),
                "_processed_at": timestamp_literal(self.processed_at),
                "_pipeline_run_id": lit(self.run_id),
            }
        )


def mask_events(events: DataFrame, salt: str) -> DataFrame:
    """Convert epoch columns to timestamps and mask PII, skipping columns that are absent.

    An out-of-range event time becomes null, and its raw value is preserved in `_odd_ts`.
    """
    if "ts" in events.columns:
        events = events.withColumn(
            "_odd_ts", when(from_epoch_ms("ts").isNull(), col("ts"))
        )
    replacements = {
        "ts": from_epoch_ms("ts").alias("ts"),
        "registration": from_epoch_ms("registration").alias("registration"),
        "user_id": pseudonymize_user_id(salt),
        "zip": mask_zip(),
        "lon": mask_coordinate("lon"),
        "lat": mask_coordinate("lat"),
    }
    retained_columns = events.drop("first_name", "last_name").columns
    return events.select(
        *(replacements.get(column, column) for column in retained_columns)
    )


def silver_job(topic: Topic) -> Job:
    """Return the job that loads a topic's silver table. It is named after its bronze source table."""
    return Job("bronze", topic.name)


def silver_feed(lake: Lakehouse, topic: Topic, job_name: str) -> Feed:
    """Build the input feed for a gold job from a topic's silver table."""
    return Feed(
        Job("gold", job_name),
        topic,
        lake.silver(topic),
        "_processed_at",
        silver_job(topic),
    )


def load_silver(
    lake: Lakehouse,
    salt: str,
    topics: Iterable[Topic] = ACTIVITY_TOPICS,
    *,
    bronze: Callable[[Topic], Source] | None = None,
    before: datetime | None = None,
    run_id: str | None = None,
    log: RunLog | None = None,
) -> list[LoadResult]:
    """Load bronze rows ingested since each topic's watermark into silver and the vault.

    `bronze` overrides the source, which defaults to the lakehouse's bronze tables. Deliveries at or
    after `before` are deferred to a later run.
    """

    def load_increments(increments: list[Increment]) -> list[int]:
        with ExitStack() as caches:
            topic_messages = run_concurrently(
                lake.spark,
                (partial(_find_messages, lake, inc, caches) for inc in increments),
            )
            return store_messages(
                lake,
                dict(topic_messages),
                salt,
                Lineage(run_id) if run_id else Lineage(),
            )

    if bronze:
        feeds = [
            Feed(silver_job(topic), topic, bronze(topic), "ingested_at")
            for topic in topics
        ]
    else:
        feeds = [bronze_feed(lake, topic, silver_job(topic)) for topic in topics]
    return run_incremental_load(log or RunLog(lake), feeds, load_increments, before)


def _find_messages(
    lake: Lakehouse, increment: Increment, caches: ExitStack
) -> tuple[Topic, DeduplicatedMessages]:
    """Deduplicate an increment against silver to drop late redeliveries and keep the load idempotent.

    Only keys within the increment's offset ranges are read from silver.
    """
    topic = increment.feed.topic
    stats = increment.extent
    existing_df = register_pending_deliveries(lake, topic, stats)
    messages = deduplicated(
        increment.rows(),
        existing_df,
        extent=stats,
        scratch=f"{lake.root}/silver/_repeated",
    )
    return topic, caches.enter_context(messages)


def store_messages(
    lake: Lakehouse,
    messages_by_topic: Mapping[Topic, DeduplicatedMessages],
    salt: str,
    lineage: Lineage,
) -> list[int]:
    """Append each topic's new messages to silver and return the row count per topic.

    Identities are upserted from all messages, since an earlier attempt may have written silver but not the vault.
    """
    writes, pii_by_topic = [], {}
    for topic, messages in messages_by_topic.items():
        writes.append(
            partial(
                lake.silver(topic).append,
                lineage.stamp(mask_events(messages.new, salt), topic),
            )
        )
        if set(PII_COLUMNS) <= set(messages.every.columns):
            pii_by_topic[topic.name] = messages.every
    if pii_by_topic:
        writes.append(
            partial(upsert_vault, lake, get_latest_identities(pii_by_topic, salt))
        )
    return run_concurrently(lake.spark, writes)[: len(messages_by_topic)]
