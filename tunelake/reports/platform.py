"""Health and load reports for the service and its jobs. Event inputs are bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_millis,
    unix_seconds,
    when,
)

from tunelake.functions.clock import DAY, HOUR, HOUR_MS, YEAR_9999_MS, window_start
from tunelake.functions.events import parse_user_agent, has_valid_duration, is_error
from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.operators.timeline import with_ordered_scans, next_value
from tunelake.plans.measures import (
    aggregate_health_totals,
    sum_traffic,
    traffic_columns,
)
from tunelake.plans.run_log import FAILED, SUCCESS

SPIKE_MIN_ERRORS = 5
SPIKE_FACTOR = 3


def health_rollup(page_views: DataFrame) -> DataFrame:
    """Roll up platform health per hour, per day and overall, with exact distinct users at each grain.

    Events are pre-aggregated to one row per user and hour before being exploded to the three grains.
    """
    traffic = get_latest_deliveries(page_views, "user_id", *traffic_columns())
    hourly = sum_traffic(
        traffic, window_start("ingested_at", HOUR).alias("hour"), "user_id"
    )
    period_by_grain = create_map(
        lit("hour"),
        "hour",
        lit("day"),
        window_start("hour", DAY),
        lit("all"),
        lit(None),
    )
    period_key = ["grain", "period_start"]
    per_user = sum_traffic(
        hourly.select("*", explode(period_by_grain).alias(*period_key)),
        *period_key,
        "user_id",
    )
    totals = aggregate_health_totals(per_user, "user_id", *period_key)
    return totals.withColumn(
        "error_rate", col("total_errors") / col("total_page_views")
    )


def client_error_rates(page_views: DataFrame) -> DataFrame:
    """Compute error rates by client, major version and device, parsing each user agent only once per user."""
    events = get_latest_deliveries(
        page_views, "user_agent", "user_id", is_error().alias("is_error")
    )
    per_agent = events.groupBy("user_agent", "user_id").agg(
        count("*").alias("page_views"), count_if("is_error").alias("errors")
    )
    return per_agent.groupBy(*parse_user_agent()).agg(
        F.sum("page_views").alias("page_views"),
        count_distinct("user_id").alias("users"),
        F.sum("errors").alias("errors"),
        (F.sum("errors") / F.sum("page_views")).alias("error_rate"),
    )


def error_spikes(
    page_views: DataFrame,
    min_errors: int = SPIKE_MIN_ERRORS,
    factor: int = SPIKE_FACTOR,
) -> DataFrame:
    """Compute hourly error rates and flag spikes.

    A spike has at least `min_errors` errors and a rate above `factor` times that of the previous 24 hours.
    """
    hourly_counts = (
        get_latest_deliveries(page_views, is_error().alias("is_error"))
        .groupBy(window_start("ingested_at", HOUR).alias("hour_start"))
        .agg(count("*").alias("page_views"), count_if("is_error").alias("errors"))
    )
    # There is only one row per hour, so the time range bounds the size of this unpartitioned window.
    baseline_window = Window.orderBy(unix_seconds("hour_start")).rangeBetween(
        -int(DAY.total_seconds()), -1
    )
    errors = col("errors")
    views = col("page_views")
    baseline_errors = F.sum(errors).over(baseline_window)
    baseline_views = F.sum(views).over(baseline_window)
    exceeds_threshold = (
        errors.cast("decimal(18)") * baseline_views
        > views.cast("decimal(18)") * baseline_errors * factor
    )
    return hourly_counts.withColumns(
        {
            "error_rate": errors / views,
            "baseline_rate": baseline_errors / baseline_views,
            "is_spike": (errors >= min_errors)
            & coalesce(exceeds_threshold, lit(False)),
        }
    )


def concurrent_plays(listens: DataFrame) -> DataFrame:
    """Compute each hour's peak concurrent plays, the time of the peak and the total play time.

    Plays are split at hour boundaries so each hour can be processed independently. Start and end deltas
    are summed per millisecond, so the sweep line covers at most 3.6 million rows per hour at any volume.
    """
    plays = get_latest_deliveries(listens, "ts", "duration").filter(
        col("ts").between(0, YEAR_9999_MS - 1) & has_valid_duration()
    )
    start = col("ts")
    end = col("ts") + 1000 * floor("duration")
    segments = plays.withColumn(
        "hour", explode(sequence(start - start % HOUR_MS, end - 1, lit(HOUR_MS)))
    )
    endpoints = array(
        struct(greatest(start, "hour").alias("at"), lit(1).alias("change")),
        struct(least(end, col("hour") + HOUR_MS).alias("at"), lit(-1).alias("change")),
    )
    deltas = (
        segments.select("hour", inline(endpoints))
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = deltas.withColumn(
        "playing", F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    )
    hourly_stats = concurrency.groupBy("hour").agg(
        F.max("playing").alias("peak_plays"),
        timestamp_millis(min_by("at", struct(-col("playing"), "at"))).alias("peak_at"),
        F.sum(col("change") * (col("hour") - col("at"))).alias("played_ms"),
    )
    return hourly_stats.select(
        timestamp_millis("hour").alias("hour_start"), *hourly_stats.columns[1:]
    )


def failure_streaks(history: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failures, grouping failed runs by the next successful run."""
    job_key = ["bucket_name", "table_name"]
    runs = (
        history.filter(col("status").isin(SUCCESS, FAILED))
        .select(*job_key, "processed_at", "status")
        .distinct()
    )
    # A failure starts with a null `recovered_at`, so it sorts before a success with the same timestamp.
    runs_with_recovery = with_ordered_scans(
        runs.withColumn(
            "recovered_at", when(col("status") == SUCCESS, col("processed_at"))
        ),
        job_key,
        ["processed_at", "recovered_at"],
        window_start("processed_at", DAY),
        recovered_at=next_value("recovered_at"),
    )
    return (
        runs_with_recovery.filter(col("status") == FAILED)
        .groupBy(*job_key, "recovered_at")
        .agg(
            F.min("processed_at").alias("first_failed_at"),
            F.max("processed_at").alias("last_failed_at"),
            count("*").alias("failures"),
        )
        .select(
            *job_key, "first_failed_at", "last_failed_at", "failures", "recovered_at"
        )
    )
