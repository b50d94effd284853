"""Classify dead letters by cause and replay the repairable ones to bronze."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    greatest,
    lit,
    struct,
    when,
)

from tunelake.functions.clock import MICROSECOND, timestamp_literal, shift_timestamp
from tunelake.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    parse_json_literal,
    parse_string_fields,
)
from tunelake.operators.deliveries import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    OFFSET_ORDER,
    compute_delivery_stats,
)
from tunelake.operators.frames import union_all
from tunelake.operators.ranking import last_row
from tunelake.operators.skew import join_lookup
from tunelake.session import cached
from tunelake.sources.lakehouse import Lakehouse
from tunelake.topics import Topic

# The payload is not a complete JSON object: truncated JSON, plain text, an array or a scalar.
NOT_OBJECT = "not_object"
# The payload is valid except for quoted numbers.
REPAIRED = "repaired"
# A value doesn't match its field's type even after unquoting.
BAD_VALUE = "bad_value"


def diagnose_dead_letters(dead_letters_df: DataFrame, topic: Topic) -> DataFrame:
    """Set `cause` on dead letters and add `repair`, a struct of all fields parsed after unquoting."""
    raw_values = {field: col(f"_text.`{field.key}`") for field in topic.fields}
    typed_values = {
        field: parse_json_literal(raw_values[field], field.type)
        for field in topic.fields
    }
    type_mismatches = array(
        *(
            raw_values[f].isNotNull() & typed_values[f].isNull()
            for f in topic.fields
            if f.type != "string"
        )
    )
    cause = (
        when(col(f"_text.{CORRUPT_RECORD_COLUMN}").isNotNull(), NOT_OBJECT)
        .when(array_contains(type_mismatches, True), BAD_VALUE)
        .otherwise(REPAIRED)
    )
    return (
        dead_letters_df.withColumn("payload", col("corrupt_record"))
        .withColumn("_text", parse_string_fields(topic.fields))
        .withColumns(
            {
                "cause": cause,
                "repair": struct(
                    *(typed_values[f].alias(f.column) for f in topic.fields)
                ),
            }
        )
        .drop("payload", "_text")
    )


def replay_dead_letters(
    lake: Lakehouse, topic: Topic, now: datetime | None = None
) -> int:
    """Classify a topic's new dead letters, move the repairable ones to bronze and return the number moved.

    Each message's outcome depends on its latest delivery. Repaired rows get a new ingestion time
    because the silver watermark has passed the original, which is kept in `_replayed_from`. The
    repaired row becomes the latest delivery, so retrying an interrupted replay appends no duplicates.
    """
    bronze_table = lake.bronze(topic).prepare()
    dlq_table = lake.dead_letters(topic).prepare()
    partitions = dlq_table.partitions_of(dlq_table.read(col("cause").isNull()))
    if not partitions:
        return 0
    with cached(
        diagnose_dead_letters(dlq_table.read_partitions(partitions), topic)
    ) as diagnosed_df:
        offset_filter = compute_delivery_stats(diagnosed_df).covers()
        latest_df = _filter_latest_deliveries(
            diagnosed_df,
            bronze_table.read(offset_filter),
            dlq_table.read(offset_filter, refresh=False),
        )
        repaired_df = latest_df.filter(col("cause") == REPAIRED).select(
            "repair.*",
            *MESSAGE_KEY,
            greatest(
                timestamp_literal(now or datetime.now(UTC)),
                shift_timestamp("ingested_at", MICROSECOND),
            ).alias("ingested_at"),
            col("ingested_at").alias("_replayed_from"),
        )
        replayed_count = bronze_table.append(repaired_df)

        is_repairable = col("cause") == REPAIRED
        unreplayed_df = _filter_not_in_bronze(
            diagnosed_df.filter(is_repairable), bronze_table.read(offset_filter)
        )
        dlq_table.rewrite(
            union_all([diagnosed_df.filter(~is_repairable), unreplayed_df]).drop(
                "repair"
            ),
            partitions,
        )
    return replayed_count


def get_replay_outcomes(lake: Lakehouse, topic: Topic) -> DataFrame:
    """Return the replay `outcome` of each dead-lettered message, with its fields if it was repaired."""
    bronze_df = lake.bronze(topic).read()
    dead_letters_df = lake.dead_letters(topic).read()
    unresolved_df = _filter_latest_deliveries(
        dead_letters_df.select(*ARRIVAL_ORDER, col("cause").alias("outcome")), bronze_df
    )
    was_replayed = (
        col("_replayed_from").isNotNull()
        if "_replayed_from" in bronze_df.columns
        else lit(False)
    )
    return union_all(
        [
            bronze_df.filter(was_replayed).withColumn("outcome", lit(REPAIRED)),
            unresolved_df,
        ]
    )


def _filter_not_in_bronze(
    dead_letters_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Return dead letters whose message key is not in bronze. Duplicates may heavily skew either side."""
    join_key = concat_ws(":", *MESSAGE_KEY).alias("_message")
    matched_keys_df = (
        dead_letters_df.select(*MESSAGE_KEY)
        .distinct()
        .join(bronze_df.select(*MESSAGE_KEY).distinct(), MESSAGE_KEY)
    )
    flagged_df = join_lookup(
        dead_letters_df.select("*", join_key),
        matched_keys_df.select(join_key, lit(True).alias("_found")),
        "_message",
    )
    return flagged_df.filter(col("_found").isNull()).drop("_message", "_found")


def _filter_latest_deliveries(
    dead_letters_df: DataFrame, *other_dfs: DataFrame
) -> DataFrame:
    """Return dead letters that are the latest delivery of their message, taking `other_dfs` into account."""
    arrivals_df = union_all(df.select(*ARRIVAL_ORDER) for df in other_dfs)
    latest_arrivals_df = arrivals_df.groupBy(*MESSAGE_KEY).agg(
        F.max("ingested_at").alias("ingested_at")
    )
    matched_df = latest_arrivals_df.join(
        dead_letters_df.select(*MESSAGE_KEY).distinct(), MESSAGE_KEY, "left_semi"
    )
    deliveries_df = union_all(
        [dead_letters_df.withColumn("_is_letter", lit(True)), matched_df]
    )
    return (
        last_row(deliveries_df, OFFSET_ORDER, ["ingested_at", "_is_letter"])
        .filter("_is_letter")
        .drop("_is_letter")
    )
