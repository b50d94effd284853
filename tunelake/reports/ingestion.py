"""Audits of producer payloads and bronze ingestion. `bronze` maps topic names to tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_estimate,
    inline,
    lag,
    lead,
    length,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    trim,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import StringType, StructField

from tunelake.functions.clock import DAY, utc_day, window_start
from tunelake.functions.events import distinct_sketch, is_play, all_not_null, total
from tunelake.functions.payloads import infer_key_types
from tunelake.operators.deliveries import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    OFFSET_ORDER,
    get_earliest_deliveries,
    get_latest_deliveries,
)
from tunelake.operators.frames import union_labelled
from tunelake.operators.ranking import first_row
from tunelake.operators.skew import salt_bucket
from tunelake.operators.timeline import with_ordered_scans, max_before
from tunelake.topics import TOPICS, Topic

LATENESS_ALLOWANCES = (60, 600, 3_600, 86_400)

_OFFSET_SLICE_BITS = 14


def schema_drift(
    messages: DataFrame, topics: Iterable[Topic] = TOPICS.values()
) -> DataFrame:
    """Report the top-level JSON keys and value types observed per topic, and whether the schema declares each key.

    If an object has duplicate keys, the last value is used.
    """
    # There are few distinct payload schemas, so aggregate by schema before exploding to one row per key.
    schema_counts = messages.groupBy("topic", infer_key_types().alias("entries")).agg(
        count("*").alias("deliveries"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    keys = col("entries.json_key")
    deduplicated_entries = F.filter(
        "entries",
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["json_key"]
        ),
    )
    declared_keys = [
        f"{topic.name}:{field.key}" for topic in topics for field in topic.fields
    ]
    return (
        schema_counts.select("*", inline(deduplicated_entries))
        .groupBy("topic", "json_key", "json_kind")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            concat_ws(":", "topic", "json_key").isin(declared_keys).alias("declared"),
        )
    )


def offset_gaps(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing and redelivered offsets in bronze for each topic partition."""
    message_keys = union_labelled(
        {name: df.select(*MESSAGE_KEY) for name, df in bronze.items()}
    )
    offsets = with_ordered_scans(
        message_keys.groupBy("topic", *MESSAGE_KEY).agg(count("*").alias("copies")),
        ["topic", "kafka_partition"],
        ["kafka_offset"],
        shiftright("kafka_offset", _OFFSET_SLICE_BITS),
        previous_offset=max_before("kafka_offset"),
    )
    gap_start = col("previous_offset") + 1
    gap_size = col("kafka_offset") - gap_start
    return offsets.groupBy("topic", "kafka_partition").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("messages"),
        count_if(col("copies") > 1).alias("redelivered"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        total(gap_size).alias("missing"),
        coalesce(F.max(gap_size), lit(0)).alias("longest_gap"),
        min_by(gap_start, when(gap_size > 0, struct(-gap_size, gap_start))).alias(
            "longest_gap_start"
        ),
    )


def redelivery_delays(
    bronze: Mapping[str, DataFrame], horizons: Sequence[int] = LATENESS_ALLOWANCES
) -> DataFrame:
    """Count the redeliveries that deduplication would miss for each state TTL in `horizons`, in seconds."""
    deliveries = union_labelled(
        {name: df.select(*ARRIVAL_ORDER) for name, df in bronze.items()}
    )
    # Aggregate to one row per message and batch, even if the batch contains duplicates.
    batch_counts = deliveries.groupBy("topic", *ARRIVAL_ORDER).agg(
        count("*").alias("copies")
    )
    ingested_us = unix_micros("ingested_at")
    delays = batch_counts.withColumn(
        "delay",
        ingested_us
        - F.min(ingested_us).over(Window.partitionBy(*OFFSET_ORDER, "topic")),
    )
    horizon_stats = (
        struct(
            lit(seconds).alias("horizon_seconds"),
            (F.sum("copies") - count_if(col("delay") == 0)).alias("redeliveries"),
            total(when(col("delay") > seconds * 1_000_000, col("copies"))).alias(
                "missed"
            ),
        )
        for seconds in horizons
    )
    return (
        delays.groupBy("topic")
        .agg(array(*horizon_stats).alias("tallies"))
        .select("topic", inline("tallies"))
    )


def consumer_lag(messages: DataFrame) -> DataFrame:
    """Count messages produced and consumed per topic and five-minute window, with the lag at window end."""
    message_times = messages.select("topic", *MESSAGE_KEY, "produced_at", "ingested_at")
    exploded_windows = posexplode(
        array(window_start("produced_at"), window_start("ingested_at"))
    )
    throughput = (
        first_row(message_times, [*OFFSET_ORDER, "topic"], ["ingested_at"])
        .select(
            "topic", "kafka_partition", exploded_windows.alias("end", "window_start")
        )
        .groupBy("topic", "kafka_partition", "window_start")
        .agg(
            count_if(col("end") == 0).alias("produced"),
            count_if(col("end") == 1).alias("consumed"),
        )
    )
    # Each topic or partition now has one row per time window, so the time range bounds the sort size.
    by_topic = Window.partitionBy("topic")
    by_partition = Window.partitionBy("topic", "kafka_partition").orderBy("step")
    step_cols = {
        "step": row_number().over(by_topic.orderBy("window_start")),
        "steps": count("*").over(by_topic),
    }
    numbered_windows = (
        throughput.select("topic", "window_start").distinct().withColumns(step_cols)
    )
    partition_lags = throughput.join(
        numbered_windows, ["topic", "window_start"]
    ).withColumns(
        {
            "lag": F.sum(col("produced") - col("consumed")).over(by_partition),
            "since": when(lag("step").over(by_partition).isNull(), 1).otherwise(
                col("step")
            ),
            "until": coalesce(lead("step").over(by_partition) - 1, "steps"),
        }
    )
    # Forward-fill each partition's lag across idle windows. Lag is zero before its first active window.
    is_active = col("shown_at") == col("step")
    return (
        partition_lags.withColumn("shown_at", explode(sequence("since", "until")))
        .withColumn("lag", when(col("shown_at") < col("step"), 0).otherwise(col("lag")))
        .groupBy("topic", "shown_at")
        .agg(
            F.max(when(is_active, col("window_start"))).alias("window_start"),
            *(
                F.sum(when(is_active, col(name))).alias(name)
                for name in ("produced", "consumed")
            ),
            (F.sum(when(is_active, col("consumed"))) / 5).alias("rate_per_minute"),
            F.sum("lag").alias("total_lag"),
            F.max("lag").alias("max_partition_lag"),
        )
        .drop("shown_at")
    )


def late_events(
    bronze: Mapping[str, DataFrame], allowances: Sequence[int] = LATENESS_ALLOWANCES
) -> DataFrame:
    """Count the messages an event-time watermark would drop, per topic, day and allowed lateness in seconds.

    As with Spark's watermark, each message is compared with the maximum `ts` of all earlier batches.
    """
    messages = _union_earliest_deliveries(bronze).filter(all_not_null("ts"))
    # Salt the join key by offset range, so only large catch-up batches span many salt values.
    messages = messages.withColumn(
        "salt", salt_bucket(shiftright("kafka_offset", _OFFSET_SLICE_BITS))
    )
    batches = with_ordered_scans(
        messages.groupBy("topic", "ingested_at").agg(
            F.max("ts").alias("newest"), collect_set("salt").alias("salt")
        ),
        ["topic"],
        ["ingested_at"],
        window_start("ingested_at", DAY),
        newest=max_before("newest"),
    )
    lateness_stats = (
        struct(
            lit(seconds).alias("allowance_seconds"),
            count("*").alias("messages"),
            count_if(col("ts") < try_subtract("newest", lit(1000 * seconds))).alias(
                "late_messages"
            ),
        )
        for seconds in allowances
    )
    return (
        messages.join(
            batches.withColumn("salt", explode("salt")),
            ["topic", "ingested_at", "salt"],
            "left",
        )
        .groupBy("topic", utc_day("ingested_at").alias("day"))
        .agg(array(*lateness_stats).alias("tallies"))
        .select("topic", "day", inline("tallies"))
        .withColumn("late_share", col("late_messages") / col("messages"))
    )


def ingest_delays(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate p50, p95 and p99 event-to-bronze latency per topic and day using mergeable sketches."""
    latency_ms = unix_millis("ingested_at") - col("ts")
    percentiles = (50, 95, 99)
    daily_stats = (
        _union_earliest_deliveries(bronze)
        .filter(col("ts") >= 0)
        .groupBy("topic", utc_day("ingested_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            F.min(latency_ms).alias("min_ms"),
            percentile_approx(
                latency_ms, [percent / 100 for percent in percentiles], 2_000
            ).alias("quantiles"),
            F.max(latency_ms).alias("max_ms"),
        )
    )
    percentile_cols = (
        col("quantiles")[index].alias(f"p{percent}_ms")
        for index, percent in enumerate(percentiles)
    )
    return daily_stats.select(
        "topic", "day", "messages", "min_ms", *percentile_cols, "max_ms"
    )


def _union_earliest_deliveries(bronze: Mapping[str, DataFrame]) -> DataFrame:
    return union_labelled(
        {name: get_earliest_deliveries(df, "ts") for name, df in bronze.items()}
    )


def listen_view_mismatches(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Return plays that don't reconcile between listens and NextSong page views. Both feed the fact tables."""
    play_key = ["session_id", "item_in_session"]
    details = struct("user_id", "ts", "artist", "song", "duration").alias("details")
    sources = {
        "listen": get_latest_deliveries(listens, *play_key, details),
        "view": get_latest_deliveries(
            page_views, *play_key, details, is_play().alias("is_play")
        ).filter("is_play"),
    }
    plays = (
        union_labelled(sources, "side")
        .filter(all_not_null(*play_key))
        .groupBy(*play_key)
        .agg(
            count_if(col("side") == "listen").alias("listens"),
            count_if(col("side") == "view").alias("views"),
            (F.min("details") != F.max("details")).alias("differ"),
        )
    )
    mismatch_type = (
        when(col("views") == 0, "listen_only")
        .when(col("listens") == 0, "view_only")
        .when(greatest("listens", "views") > 1, "repeated")
        .when(col("differ"), "mismatch")
    )
    return plays.select(
        *play_key, "listens", "views", mismatch_type.alias("problem")
    ).filter(all_not_null("problem"))


def column_profile(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, blanks, maximum length and approximate distinct count in one scan per table."""
    return union_labelled(
        {
            name: df.agg(
                array(*map(_profile_column, df.schema)).alias("columns")
            ).select(inline("columns"))
            for name, df in bronze.items()
        }
    )


def _profile_column(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    blank_count = (
        count_if(trim(field.name) == "") if is_string else lit(None).cast("bigint")
    )
    max_length = F.max(length(field.name)) if is_string else lit(None).cast("int")
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(field.name)).alias("null_count"),
        blank_count.alias("blank_count"),
        max_length.alias("max_length"),
        hll_sketch_estimate(distinct_sketch(field.name)).alias("distinct_values"),
    )
