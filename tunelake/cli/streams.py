"""Commands for long-running streaming jobs and for printing their metrics."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunelake.cli.commands import TOPICS_OPTION, Option, command, get_salt, topics
from tunelake.plans.bronze import parse_messages, filter_valid_rows
from tunelake.session import await_streams
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.messages import read_kafka, read_landing
from tunelake.streaming import logins, users, windows
from tunelake.streaming.batches import EVERY_TEN_SECONDS
from tunelake.streaming.error_rates import start_error_rates
from tunelake.streaming.exposition import render_gauges
from tunelake.streaming.ingest import start_bronze, start_silver_stream
from tunelake.streaming.kpis import EVERY_FIFTEEN_SECONDS, start_kpis
from tunelake.streaming.progress import recording_progress
from tunelake.topics import LISTENS, LOGINS, PAGE_VIEWS, Topic

_SOURCE_OPTIONS = (
    Option("--kafka", metavar="SERVERS", help="read from these brokers"),
    Option(
        "--landing",
        metavar="FOLDER",
        help="read raw messages from Parquet files in this folder instead",
    ),
    Option(
        "--max-per-batch",
        type=int,
        help="the most messages (Kafka) or files (folder) in a batch",
    ),
    Option("--once", action="store_true", help="process what is available, then stop"),
)

# Each job takes the lakehouse, a function that returns a topic's parsed stream, and a trigger interval.
_STREAMING_JOBS = {
    "silver-listens": lambda lake, read_topic, interval: start_silver_stream(
        lake, read_topic(LISTENS), LISTENS, get_salt(), interval
    ),
    "silver-page-views": lambda lake, read_topic, interval: start_silver_stream(
        lake, read_topic(PAGE_VIEWS), PAGE_VIEWS, get_salt(), interval
    ),
    "platform-health": lambda lake, read_topic, interval: windows.start_platform_health(
        lake, read_topic(PAGE_VIEWS), get_salt(), interval
    ),
    "event-time-plays": lambda lake, read_topic, interval: windows.start_event_time_plays(
        lake, read_topic(LISTENS), interval
    ),
    "trending-songs": lambda lake, read_topic, interval: windows.start_trending_songs(
        lake, read_topic(LISTENS), interval
    ),
    "sittings": lambda lake, read_topic, interval: users.start_listening_sessions(
        lake, read_topic(LISTENS), get_salt(), interval
    ),
    "level-changes": lambda lake, read_topic, interval: users.start_level_changes(
        lake, read_topic(PAGE_VIEWS), get_salt(), interval
    ),
    "login-listens": lambda lake, read_topic, interval: logins.start_login_to_listen(
        lake, read_topic(LOGINS), read_topic(LISTENS), get_salt(), interval
    ),
    "login-alerts": lambda lake, read_topic, interval: logins.start_failure_alerts(
        lake, read_topic(LOGINS), interval
    ),
}


@command(*_SOURCE_OPTIONS, TOPICS_OPTION, Option("--every", default=EVERY_TEN_SECONDS))
def ingest(lake: Lakehouse, args: Namespace) -> None:
    """Stream each topic into its bronze and dead-letter tables."""
    _run_streams(
        lake,
        args,
        [
            partial(start_bronze, lake, _read_message_stream(lake, args, topic), topic)
            for topic in topics(args)
        ],
    )


@command(*_SOURCE_OPTIONS, Option("--every", default=EVERY_FIFTEEN_SECONDS))
def kpis(lake: Lakehouse, args: Namespace) -> None:
    """Continuously update the sliding-window listening KPIs and dashboard gauges."""
    _run_streams(
        lake,
        args,
        [partial(start_kpis, lake, _read_message_stream(lake, args, LISTENS))],
    )


@command(*_SOURCE_OPTIONS, TOPICS_OPTION, Option("--every", default=EVERY_TEN_SECONDS))
def error_rates(lake: Lakehouse, args: Namespace) -> None:
    """Continuously update each topic's malformed payload rate per five-minute window."""
    streams = {topic: _read_message_stream(lake, args, topic) for topic in topics(args)}
    _run_streams(lake, args, [partial(start_error_rates, lake, streams)])


@command(
    Option(
        "--kind",
        choices=("newest", "complete"),
        default="newest",
        help="which window to show",
    )
)
def gauges(lake: Lakehouse, args: Namespace) -> None:
    """Print the listening gauges and each stream's lag and throughput in Prometheus text format."""
    print(render_gauges(lake, args.kind), end="")


@command(
    Option("jobs", nargs="+", choices=_STREAMING_JOBS),
    *_SOURCE_OPTIONS,
    Option("--every", default=EVERY_TEN_SECONDS),
)
def live(lake: Lakehouse, args: Namespace) -> None:
    """Run the selected streaming jobs to update their tables directly from the topics."""

    def read_topic(topic: Topic) -> DataFrame:
        return filter_valid_rows(
            parse_messages(_read_message_stream(lake, args, topic), topic)
        )

    _run_streams(
        lake,
        args,
        [partial(_STREAMING_JOBS[name], lake, read_topic) for name in args.jobs],
    )


def _read_message_stream(lake: Lakehouse, args: Namespace, topic: Topic) -> DataFrame:
    if bool(args.kafka) == bool(args.landing):
        raise ValueError("give either --kafka or --landing")
    read_source = read_kafka if args.kafka else read_landing
    return read_source(
        lake.spark, args.kafka or args.landing, topic, args.max_per_batch
    )


def _run_streams(
    lake: Lakehouse,
    args: Namespace,
    query_factories: Iterable[Callable[[str | None], StreamingQuery]],
) -> None:
    with recording_progress(lake):
        await_streams(
            start_query(None if args.once else args.every)
            for start_query in query_factories
        )
