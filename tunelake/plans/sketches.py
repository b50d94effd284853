"""Daily HyperLogLog (HLL) sketches that can be merged to estimate distinct users over longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    create_map,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
)

from tunelake.functions.clock import utc_day
from tunelake.functions.events import distinct_sketch, all_not_null
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.layout import Layout
from tunelake.sources.table import Table

# At most 16 KB per sketch, for a standard error below 1%.
_PRECISION = 14


def sketch_table(lake: Lakehouse) -> Table:
    schema = "day date, segment string, page_views bigint, users binary"
    return lake.table("gold", "daily_user_sketches", schema, Layout())


def write_daily_sketches(
    lake: Lakehouse, page_views: DataFrame, user_column: str = "user_pseudo_id"
) -> int:
    """Upsert one sketch per day and segment. The input must be complete days of deduplicated page views.

    Every event counts toward the `all` segment, and toward `paid` or `free` if that is its level.
    """
    plan = when(col("level").isin("paid", "free"), col("level")).alias("plan")
    plan_sketches = (
        page_views.filter(all_not_null(user_column))
        .groupBy(utc_day("ingested_at").alias("day"), plan)
        .agg(
            count("*").alias("page_views"),
            distinct_sketch(user_column, _PRECISION).alias("users"),
        )
    )
    segments = plan_sketches.withColumn(
        "segment", explode(array_compact(array(lit("all"), "plan")))
    )
    return sketch_table(lake).merge(
        _merge_sketches(segments, "day", "segment"), ["day", "segment"]
    )


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into page views and estimated distinct users per day, per week and in total."""
    periods = create_map(
        lit("day"), "day", lit("week"), trunc("day", "week"), lit("total"), lit(None)
    )
    exploded_df = sketches.select("*", explode(periods).alias("grain", "period_start"))
    return _merge_sketches(exploded_df, "grain", "period_start", "segment").withColumn(
        "users", hll_sketch_estimate("users")
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("page_views").alias("page_views"), hll_union_agg("users").alias("users")
    )
