"""Live listening KPIs over a sliding window, and the dashboard gauges derived from them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import from_micros, timestamp_literal, shift_timestamp
from tunelake.functions.events import sketch_input, normalize_level
from tunelake.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    parse_json_literal,
    parse_string_fields,
)
from tunelake.operators.frames import create_local_df, union_all
from tunelake.operators.ranking import last_row
from tunelake.sources.lakehouse import WINDOW_DAY_LAYOUT, Lakehouse
from tunelake.sources.layout import Layout
from tunelake.sources.table import Table
from tunelake.streaming.batches import MicroBatch, start_stream
from tunelake.streaming.state import OverwriteState
from tunelake.topics import Field

EVERY_FIFTEEN_SECONDS = "15 seconds"
WINDOW = timedelta(minutes=5)
SLIDE = timedelta(seconds=30)
LATENESS = timedelta(minutes=1)
ALLOWED_LATENESS = f"{LATENESS.seconds} seconds"

_FIELDS = [
    Field(column, "string") for column in ("user_id", "song", "level", "duration")
]
_PANES = OverwriteState(
    "panes",
    "pane timestamp, plays bigint, paid_plays bigint, timed_plays bigint, duration double, "
    "listeners binary, songs binary",
)


def kpi_table(lake: Lakehouse) -> Table:
    columns = (
        "window_start timestamp, window_end timestamp, plays bigint, avg_duration double, "
        "paid_users_ratio double, active_users bigint, total_songs bigint"
    )
    return lake.table("gold", "listen_kpis", columns, WINDOW_DAY_LAYOUT)


def gauge_table(lake: Lakehouse) -> Table:
    """Return the two-row gauge table: the `newest` window (up to 30 seconds of data) and the last `complete` one."""
    columns = (
        "kind string, window_start timestamp, window_end timestamp, total_listeners bigint, "
        "paid_users_ratio double, avg_song_duration_seconds double, total_song bigint"
    )
    return lake.table("gold", "listen_gauges", columns, Layout())


def compute_listen_kpis(messages: DataFrame) -> DataFrame:
    """Compute plays, mean duration, paid ratio and approximate distinct listeners and songs per sliding window.

    Takes a batch of raw listen messages. Fields are parsed independently, so an invalid value affects only
    that field, and every delivery is counted. The paid ratio is a percentage of deliveries.
    """
    return _aggregate_windows(_aggregate_panes(messages))


def start_kpis(
    lake: Lakehouse, messages: DataFrame, every: str | None = EVERY_FIFTEEN_SECONDS
) -> StreamingQuery:
    """Upsert the KPIs (see `compute_listen_kpis`) of the windows each batch updates, and overwrite the gauges.

    Spark evicts a pane's state a minute after the pane ends, and the saved copy is dropped once no open
    window contains it. An empty batch changes nothing.
    """
    kpis = kpi_table(lake).create()
    gauges = gauge_table(lake).create()

    def process_batch(batch: MicroBatch, updates_df: DataFrame) -> None:
        panes_df = batch.cache(
            union_all(
                [batch.recall(_PANES), updates_df.withColumn("is_new", lit(True))]
            )
        )
        pane_starts = (
            when(condition, col("pane"))
            for condition in (col("is_new").isNull(), col("is_new"))
        )
        max_stored_micros, max_updated_micros = panes_df.agg(
            *(unix_micros(F.max(start)) for start in pane_starts)
        ).first()
        current_panes_df = last_row(panes_df, ["pane"], ["is_new"])
        # The next batch still filters late rows using the watermark from before this batch.
        should_retain = (
            lit(True)
            if max_stored_micros is None
            else col("pane")
            >= timestamp_literal(from_micros(max_stored_micros) - LATENESS - WINDOW)
        )
        batch.remember(_PANES, current_panes_df.filter(should_retain))

        def publish() -> None:
            kpis.merge(
                _aggregate_windows(current_panes_df, bool_or("is_new")),
                ["window_start"],
            )
            gauges.overwrite(_build_gauges(kpis, from_micros(max_updated_micros)))

        if max_updated_micros is not None:
            batch.write(publish)

    return start_stream(
        lake,
        "listen_kpis",
        _aggregate_panes(messages),
        process_batch,
        every,
        output_mode="update",
    )


def _aggregate_panes(messages: DataFrame) -> DataFrame:
    """Compute sums and HLL sketches per slide interval, so each delivery is aggregated once, not once per window."""
    parsed_df = messages.select(
        "ingested_at", parse_string_fields(_FIELDS).alias("text")
    )
    cleaned_df = parsed_df.withColumn(
        "text", when(col(f"text.{CORRUPT_RECORD_COLUMN}").isNull(), col("text"))
    )
    plays_df = cleaned_df.select("ingested_at", "text.*").select(
        "ingested_at",
        sketch_input("userId").alias("listener"),
        sketch_input("song").alias("song"),
        (normalize_level() == "paid").alias("is_paid"),
        parse_json_literal(col("duration"), "double").alias("duration"),
    )
    panes_df = (
        plays_df.withWatermark("ingested_at", ALLOWED_LATENESS)
        .groupBy(window("ingested_at", f"{SLIDE.seconds} seconds"))
        .agg(
            count("*").alias("plays"),
            count_if("is_paid").alias("paid_plays"),
            count("duration").alias("timed_plays"),
            F.sum("duration").alias("duration"),
            hll_sketch_agg("listener").alias("listeners"),
            hll_sketch_agg("song").alias("songs"),
        )
    )
    return panes_df.select(col("window.start").alias("pane"), *panes_df.columns[1:])


def _aggregate_windows(panes_df: DataFrame, having: Column | None = None) -> DataFrame:
    """Roll panes up into sliding-window KPIs, optionally filtered by the aggregate condition `having`."""
    window_start = explode(
        array(
            *(
                shift_timestamp("pane", -slides * SLIDE)
                for slides in range(WINDOW // SLIDE)
            )
        )
    )
    windows_df = (
        panes_df.withColumn("window_start", window_start)
        .groupBy(
            "window_start", shift_timestamp("window_start", WINDOW).alias("window_end")
        )
        .agg(
            F.sum("plays").alias("plays"),
            try_divide(F.sum("duration"), F.sum("timed_plays")).alias("avg_duration"),
            (100 * F.sum("paid_plays") / F.sum("plays")).alias("paid_users_ratio"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("active_users"),
            hll_sketch_estimate(hll_union_agg("songs")).alias("total_songs"),
            (lit(True) if having is None else having).alias("is_wanted"),
        )
    )
    return windows_df.filter("is_wanted").drop("is_wanted")


def _build_gauges(kpis: Table, latest_start: datetime) -> DataFrame:
    window_starts = {"newest": latest_start, "complete": latest_start - WINDOW}
    windows_df = create_local_df(
        kpis.spark,
        ((kind, start, start + WINDOW) for kind, start in window_starts.items()),
        "kind string, window_start timestamp, window_end timestamp",
    )
    metrics_df = kpis.read_range(
        "window_start", window_starts["complete"], latest_start
    ).select(
        "window_start",
        col("active_users").alias("total_listeners"),
        "paid_users_ratio",
        col("avg_duration").alias("avg_song_duration_seconds"),
        col("total_songs").alias("total_song"),
    )
    return windows_df.join(metrics_df, "window_start", "left").fillna(0)
