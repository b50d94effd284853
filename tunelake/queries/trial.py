"""Shared helpers for trial runs: an empty lakehouse, a demo salt and bronze and silver loaders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tunelake.functions.clock import EPOCH, MICROSECOND, from_micros
from tunelake.operators.deliveries import ARRIVAL_ORDER, MESSAGE_KEY, deduplicated
from tunelake.operators.frames import union_labelled
from tunelake.plans.bronze import load_bronze, filter_by_topic
from tunelake.plans.run_log import DEFAULT_WATERMARK, LoadResult, RunLog
from tunelake.plans.silver import Lineage, mask_events, silver_job
from tunelake.session import run_concurrently, new_shared_path
from tunelake.sources.archive import read_table
from tunelake.sources.jdbc import Database, embedded_database
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.layout import Layout
from tunelake.sources.replay import Replay
from tunelake.sources.table import StorageConfig, Table, is_public
from tunelake.streaming.ingest import start_bronze
from tunelake.topics import Topic

# Not a secret: a fixed salt makes trial results reproducible. Production jobs have no default salt.
DEMO_SALT = "demo_salt"

# Cutoffs that split the archive into runs for trials of incremental jobs.
RUN_CUTOFFS = (datetime(2025, 3, 12, tzinfo=UTC), datetime(2025, 3, 22, tzinfo=UTC))
# Cutoffs for fact tables. Each falls inside a five-minute window so that two runs update the same row.
MID_WINDOW_CUTOFFS = (
    datetime(2025, 3, 12, 19, 2, 30, tzinfo=UTC),
    datetime(2025, 3, 22, 19, 2, 30, tzinfo=UTC),
)


def create_trial_lakehouse(
    spark: SparkSession, storage: StorageConfig = StorageConfig()
) -> Lakehouse:
    """Create an empty lakehouse with unique namespaces in the shared directory."""
    return Lakehouse(
        spark,
        new_shared_path(spark, "lakehouse"),
        f"trial_{uuid.uuid4().hex[:12]}_",
        storage,
    )


def reporting_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    """Return a context manager that yields `database`, or a temporary embedded database if none is given."""
    return nullcontext(database) if database else embedded_database(spark)


def read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def last_arrival(deliveries: DataFrame) -> datetime:
    """Return the latest ingestion time, or the epoch if there is none. Trials use it as the current time."""
    (micros,) = deliveries.agg(unix_micros(F.max("ingested_at"))).first()
    return EPOCH if micros is None else from_micros(micros)


def load_into_bronze(
    lake: Lakehouse, messages: DataFrame, topics: Iterable[Topic]
) -> None:
    run_concurrently(
        lake.spark, (partial(load_bronze, lake, messages, topic) for topic in topics)
    )


def stream_into_bronze(
    lake: Lakehouse, messages: DataFrame, topics: Sequence[Topic]
) -> None:
    """Replay raw messages through one ingestion stream per topic, resuming where the last replay stopped."""
    messages_by_topic = {
        topic.name: filter_by_topic(messages, topic) for topic in topics
    }
    with Replay(messages_by_topic, inbox=f"{lake.root}/replayed") as replay:
        replay.run(
            lambda: [
                start_bronze(lake, replay.stream(topic.name), topic, every=None)
                for topic in topics
            ]
        )


def load_silver_in_batches(
    lake: Lakehouse,
    data_dir: str,
    topics: Iterable[Topic],
    salt: str,
    cutoffs: Sequence[datetime] = (),
) -> Iterator[int]:
    """Load archived events into silver, pausing at each cutoff so that gold jobs can run between batches.

    Yields the 1-based batch number after each batch is written and logged. Redeliveries are
    deduplicated across the whole archive.
    """

    def read_masked_events(
        topic: Topic, cache_stack: ExitStack
    ) -> tuple[Topic, DataFrame]:
        messages = cache_stack.enter_context(
            deduplicated(read_table(lake.spark, data_dir, topic.name))
        )
        return topic, mask_events(messages.every, salt)

    with ExitStack() as cache_stack:
        events = dict(
            run_concurrently(
                lake.spark,
                (partial(read_masked_events, topic, cache_stack) for topic in topics),
            )
        )
        for batch_number, (start, end) in enumerate(
            pairwise([None, *cutoffs, None]), start=1
        ):
            in_batch, lineage = (
                Layout().time_range("ingested_at", start, end and end - MICROSECOND),
                Lineage(),
            )
            batches = {
                topic: lineage.stamp(df.filter(in_batch), topic)
                for topic, df in events.items()
            }
            row_counts = run_concurrently(
                lake.spark,
                (partial(lake.silver(t).append, df) for t, df in batches.items()),
            )
            watermarks = (
                start - MICROSECOND if start else DEFAULT_WATERMARK,
                end - MICROSECOND if end else lineage.processed_at,
            )
            RunLog(lake).succeeded(
                LoadResult(silver_job(topic), *watermarks, count)
                for topic, count in zip(batches, row_counts)
            )
            yield batch_number


def read_topic_tables(
    get_table: Callable[[Topic], Table], topics: Iterable[Topic]
) -> DataFrame:
    """Union the topics' tables, selecting source metadata first and then the public fields in topic order."""
    df = union_labelled({topic.name: get_table(topic).read() for topic in topics})
    public_fields = filter(is_public, df.drop("topic", *ARRIVAL_ORDER).columns)
    return df.select("topic", *MESSAGE_KEY, "ingested_at", *public_fields)
