"""Hourly page view forecasting based on daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    median,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tunelake.functions.clock import HOUR, MICROSECOND, timestamp_literal
from tunelake.operators.deliveries import ARRIVAL_ORDER, get_latest_deliveries

TRAINING_WEEKS = 3

_HOURS_PER_WEEK = 168


def forecast_traffic(
    page_views: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return forecast and actual page views for each hour of the week after the cutoff.

    Each forecast is the day-of-week hourly mean times an hour-of-day seasonal factor. The factor is a
    median because an ingestion outage shifts several hours of views into one. Hours before the first
    event are excluded from training.
    """
    cutoff_micros = unix_micros(timestamp_literal(cutoff))
    hour_micros = HOUR // MICROSECOND
    counts = (
        get_latest_deliveries(page_views.select(*ARRIVAL_ORDER))
        .groupBy(
            floor((unix_micros("ingested_at") - cutoff_micros) / hour_micros).alias(
                "hour"
            )
        )
        .agg(count("*").alias("views"))
    )
    # The data is small from here on: one row per hour for a few weeks.
    calendar = page_views.sparkSession.range(
        -training_weeks * _HOURS_PER_WEEK, _HOURS_PER_WEEK, numPartitions=1
    ).toDF("hour")
    hour, views = col("hour"), col("views")
    first_hour = F.min(when(views > 0, hour)).over(Window.partitionBy())
    hourly_views = (
        calendar.join(counts, "hour", "left")
        .fillna(0)
        .withColumn("known", when((hour < 0) & (hour >= first_hour), views))
        .withColumn(
            "share",
            try_divide(
                "known", avg("known").over(Window.partitionBy(floor(hour / 24)))
            ),
        )
    )
    weekday_mean = avg("known").over(
        Window.partitionBy(floor(pmod(hour, lit(_HOURS_PER_WEEK)) / 24))
    )
    level = coalesce(weekday_mean, avg("known").over(Window.partitionBy()), lit(0.0))
    seasonal_factor = coalesce(
        median("share").over(Window.partitionBy(pmod(hour, lit(24)))), lit(1.0)
    )
    return (
        hourly_views.withColumn("forecast_views", level * seasonal_factor)
        .filter(hour >= 0)
        .select(
            timestamp_micros(cutoff_micros + hour * hour_micros).alias("hour_start"),
            views.alias("actual_views"),
            "forecast_views",
        )
    )
