"""The identity vault, which maps each pseudonym to the user's latest name and exact location.

Upserts are append-only, so their cost doesn't grow with the number of users. Reads select the latest
row per user, and a daily compaction removes superseded rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tunelake.functions.clock import timestamp_literal
from tunelake.functions.events import all_not_null
from tunelake.functions.masking import PII_COLUMNS, pseudonymize_user_id
from tunelake.operators.deliveries import MESSAGE_KEY
from tunelake.operators.frames import union_labelled
from tunelake.operators.ranking import last_row
from tunelake.plans.bronze import bronze_feed
from tunelake.plans.incremental import Increment, run_incremental_load
from tunelake.plans.run_log import Job, LoadResult, RunLog
from tunelake.sources.lakehouse import Lakehouse
from tunelake.topics import Topic


def get_latest_identities(
    bronze_by_topic: Mapping[str, DataFrame], salt: str
) -> DataFrame:
    """Return one vault row per user, with all fields taken from their latest delivery across topics.

    Timestamp ties go to the topic that sorts last, so page views take precedence over listens. Replayed
    dead letters use their original ingestion time, so replaying an old one cannot restore a stale name.
    """
    identities = union_labelled(
        {
            name: _select_timestamped_identities(df)
            for name, df in bronze_by_topic.items()
        }
    )
    latest_df = last_row(
        identities.filter(all_not_null("user_id")),
        ["user_id"],
        ["updated_at", "topic", *MESSAGE_KEY],
    )
    return latest_df.select(*PII_COLUMNS, pseudonymize_user_id(salt), "updated_at")


def _select_timestamped_identities(deliveries: DataFrame) -> DataFrame:
    timestamp_columns = [
        column
        for column in ("_replayed_from", "ingested_at")
        if column in deliveries.columns
    ]
    return deliveries.select(
        *PII_COLUMNS, *MESSAGE_KEY, coalesce(*timestamp_columns).alias("updated_at")
    )


def upsert_vault(lake: Lakehouse, identities: DataFrame) -> int:
    """Append one identity per user. Each takes effect unless the vault holds a newer one."""
    return lake.vault.append(
        identities.withColumn("_stored_at", timestamp_literal(datetime.now(UTC)))
    )


def read_vault(lake: Lakehouse) -> DataFrame:
    """Return the latest identity per user, breaking ties by the most recent write."""
    return _get_latest_per_user(lake.vault.read()).drop("_stored_at")


def read_stored_identities(lake: Lakehouse) -> DataFrame:
    """Return all distinct identities in the vault, including superseded ones awaiting compaction."""
    return lake.vault.read().drop("_stored_at").distinct()


def compact_vault(lake: Lakehouse, before: date) -> None:
    """Compact partitions older than `before` to one row per user. Concurrent runs can append to later partitions."""
    vault = lake.vault
    if not vault.exists():
        return
    days = [
        day
        for day in vault.prepare().partitions()
        if day < before.isoformat() and vault.usage(day)[1]
    ]
    vault_df = vault.read_partitions(days)
    if not vault_df.filter(all_not_null("_stored_at")).isEmpty():
        vault.rewrite(
            _get_latest_per_user(vault_df).withColumn(
                "_stored_at", lit(None).cast("timestamp")
            ),
            days,
        )


def _get_latest_per_user(vault_df: DataFrame) -> DataFrame:
    return last_row(vault_df, ["user_id"], ["updated_at", "_stored_at"])


def load_vault(
    lake: Lakehouse,
    salt: str,
    topics: Iterable[Topic],
    *,
    before: datetime | None = None,
    log: RunLog | None = None,
) -> list[LoadResult]:
    """Update only the vault from new bronze rows. Use with the streaming silver job, which skips the vault."""

    def load_increments(increments: list[Increment]) -> list[int]:
        deliveries = {
            increment.feed.topic.name: increment.rows() for increment in increments
        }
        return [upsert_vault(lake, get_latest_identities(deliveries, salt))] * len(
            increments
        )

    feeds = [bronze_feed(lake, topic, Job("vault", topic.name)) for topic in topics]
    return run_incremental_load(log or RunLog(lake), feeds, load_increments, before)


def import_vault(lake: Lakehouse, legacy_df: DataFrame, salt: str) -> int:
    """Import a legacy append-only vault, keeping the latest row per user and adding pseudonyms."""
    return upsert_vault(
        lake,
        last_row(legacy_df, ["user_id"], ["updated_at"]).select(
            "*", pseudonymize_user_id(salt)
        ),
    )
