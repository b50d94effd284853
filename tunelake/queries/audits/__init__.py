"""Ingestion, job history and platform health audits over an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.run_log import get_latest_watermarks
from tunelake.queries.trial import read_raw_messages
from tunelake.reports import ingestion, platform
from tunelake.sources.archive import read_table, read_topics
from tunelake.topics import ACTIVITY_TOPICS, LISTENS, PAGE_VIEWS, TOPICS


def watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark from which each job in the run history must resume."""
    return get_latest_watermarks(read_table(spark, data_dir, "job_run_history"))


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failures and when it recovered."""
    return platform.failure_streaks(read_table(spark, data_dir, "job_run_history"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in raw payloads to detect new fields and type changes."""
    return ingestion.schema_drift(read_raw_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag and throughput per topic and five-minute window."""
    return ingestion.consumer_lag(read_raw_messages(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and redelivered offsets for each topic partition."""
    return ingestion.offset_gaps(read_topics(spark, data_dir, TOPICS.values()))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redeliveries that each of four deduplication windows would miss, to size state retention."""
    return ingestion.redelivery_delays(read_topics(spark, data_dir, TOPICS.values()))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that an event-time stream would drop under each of four watermark delays."""
    return ingestion.late_events(read_topics(spark, data_dir, ACTIVITY_TOPICS))


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency from event time to ingestion, per topic and day."""
    return ingestion.ingest_delays(read_topics(spark, data_dir, TOPICS.values()))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, length and cardinality for every column of the four bronze tables."""
    return ingestion.column_profile(read_topics(spark, data_dir, TOPICS.values()))


def listen_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listens against page views and return the mismatched plays."""
    listens, page_views = (
        read_table(spark, data_dir, topic.name) for topic in (LISTENS, PAGE_VIEWS)
    )
    return ingestion.listen_view_mismatches(listens, page_views)


def platform_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up platform health metrics per hour, per day and overall."""
    return platform.health_rollup(read_table(spark, data_dir, PAGE_VIEWS.name))


def client_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates by client application, version and device."""
    return platform.client_error_rates(read_table(spark, data_dir, PAGE_VIEWS.name))


def error_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's error rate with the rate over the preceding day."""
    return platform.error_spikes(read_table(spark, data_dir, PAGE_VIEWS.name))


def concurrent_plays_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour, for capacity planning."""
    return platform.concurrent_plays(read_table(spark, data_dir, LISTENS.name))
