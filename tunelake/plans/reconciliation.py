"""Reconciliation checks that compare each layer with its upstream layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tunelake.functions.clock import MICROSECOND, timestamp_literal, utc_day
from tunelake.operators.deliveries import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    compute_delivery_stats,
)
from tunelake.operators.frames import union_all, union_labelled
from tunelake.plans.facts import Fact
from tunelake.plans.incremental import Source
from tunelake.plans.run_log import RunLog
from tunelake.plans.silver import silver_job
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.table import is_public
from tunelake.topics import Topic

# Relative tolerance for floating-point sums of durations, which vary with summation order.
_SUM_TOLERANCE = 1e-9


def audit_silver(
    lake: Lakehouse,
    topics: Sequence[Topic],
    since: datetime | None = None,
    *,
    bronze: Callable[[Topic], Source] | None = None,
) -> DataFrame:
    """Reconcile messages ingested from `since` onwards against silver, per topic and first ingestion date.

    Each message is `stored` in silver, `waiting` past the watermark, or `lost`: no future load will
    pick it up. `doubled` counts messages stored more than once. Only key columns are read.
    """
    positions = RunLog(lake).positions(map(silver_job, topics))
    audits_by_topic = {}
    for topic in topics:
        bronze_df = (bronze or lake.bronze)(topic).read_range(
            "ingested_at", since, None
        )
        silver_df = lake.silver(topic).read(
            compute_delivery_stats(bronze_df).covers() if since else None
        )
        audits_by_topic[topic.name] = _reconcile_messages(
            bronze_df, silver_df, positions[silver_job(topic)].watermark
        )
    return union_labelled(audits_by_topic)


def _reconcile_messages(
    bronze: DataFrame, silver: DataFrame, watermark: datetime
) -> DataFrame:
    combined_df = union_all(
        [
            bronze.select(*ARRIVAL_ORDER),
            silver.select(*MESSAGE_KEY, lit(True).alias("in_silver")),
        ]
    )
    messages_df = combined_df.groupBy(*MESSAGE_KEY).agg(
        utc_day(F.min("ingested_at")).alias("day"),
        (F.max("ingested_at") > timestamp_literal(watermark)).alias("is_ahead"),
        count("ingested_at").alias("deliveries"),
        count("in_silver").alias("copies"),
    )
    silver_count = col("copies")
    is_after_watermark = col("is_ahead")
    return (
        messages_df.filter(col("deliveries") > 0)
        .groupBy("day")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("messages"),
            count_if(silver_count > 0).alias("stored"),
            count_if((silver_count == 0) & is_after_watermark).alias("waiting"),
            count_if((silver_count == 0) & ~is_after_watermark).alias("lost"),
            count_if(silver_count > 1).alias("doubled"),
        )
    )


def audit_fact_drift(
    lake: Lakehouse,
    fact: Fact,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Count a fact table's stored, expected and mismatched or unmatched rows per day, recomputing from silver.

    `start` and `end` are window boundaries. Days with `wrong_rows` need a backfill, unless a load is pending.
    """
    inclusive_end = end and end - MICROSECOND
    stored_df = fact.table(lake).read_range("window_start", start, inclusive_end)
    expected_df = fact.compute(
        *(
            lake.silver(t).read_range("ingested_at", start, inclusive_end)
            for t in fact.sources.values()
        )
    )

    is_stored = col("side") == "stored"
    match_conditions = []
    for measure, sql_type in stored_df.drop(*fact.keys).dtypes:
        if is_public(measure):
            actual, expected = (
                F.sum(when(side_filter, col(measure)))
                for side_filter in (is_stored, ~is_stored)
            )
            tolerance = (
                _SUM_TOLERANCE * greatest(F.abs(expected), lit(1))
                if sql_type == "double"
                else 0
            )
            match_conditions.append(
                (
                    (actual == expected) | (F.abs(actual - expected) <= tolerance)
                ).eqNullSafe(True)
            )
    comparison_df = (
        union_labelled({"stored": stored_df, "expected": expected_df}, "side")
        .groupBy(*fact.keys)
        .agg(
            count_if(is_stored).alias("copies"),
            bool_or(~is_stored).alias("is_expected"),
            array_contains(array(*match_conditions), False).alias("differs"),
        )
    )
    return comparison_df.groupBy(utc_day("window_start").alias("day")).agg(
        F.sum("copies").alias("stored_rows"),
        count_if("is_expected").alias("expected_rows"),
        count_if(col("differs") | (col("copies") > 1)).alias("wrong_rows"),
    )
