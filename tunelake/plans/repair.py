"""Repair issues found by `audit_silver`: duplicate messages, and missing ones that no future load will pick up."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tunelake.functions.clock import timestamp_literal
from tunelake.functions.events import total
from tunelake.operators.deliveries import (
    OFFSET_ORDER,
    deduplicated,
    compute_delivery_stats,
    get_latest_deliveries,
)
from tunelake.operators.frames import union_all
from tunelake.operators.masks import (
    filter_in_masks,
    has_null_message_key,
    build_offset_masks,
    filter_not_in_masks,
    materialize_masks,
    subtract_masks,
)
from tunelake.operators.ranking import first_row
from tunelake.plans.run_log import LoadResult, RunLog
from tunelake.plans.silver import Lineage, silver_job, store_messages
from tunelake.plans.stored_offsets import register_pending_deliveries
from tunelake.session import IterationCheckpointer
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.table import Table
from tunelake.topics import Topic

_STORED_ORDER = ["_processed_at", "ingested_at"]


class RepairResult(NamedTuple):
    removed: int
    reloaded: int


def repair_silver(
    lake: Lakehouse, topic: Topic, salt: str, bronze_df: DataFrame | None = None
) -> RepairResult:
    """Deduplicate silver and reload missing messages whose latest delivery is at or before the watermark.

    The earliest stored row is kept, and partitions without duplicates are not rewritten. Reloaded rows
    get a new processing time, so gold loads pick them up. Facts that counted a duplicate need a backfill.
    The watermark is unchanged, and an interrupted repair is safe to rerun.
    """
    removed_count = _remove_duplicates(lake.silver(topic).prepare())
    return RepairResult(
        removed_count,
        _reload_missing_messages(
            lake,
            topic,
            lake.bronze(topic).read() if bronze_df is None else bronze_df,
            salt,
        ),
    )


def _remove_duplicates(table: Table) -> int:
    # Pre-aggregate to one row per message per run that wrote it, regardless of the number of duplicates.
    write_counts_df = table.read().groupBy(*OFFSET_ORDER, *_STORED_ORDER).count()
    is_first = (
        row_number().over(Window.partitionBy(*OFFSET_ORDER).orderBy(*_STORED_ORDER))
        == 1
    )
    duplicate_count = col("count") - col("is_first").cast("int")
    checkpointer = IterationCheckpointer(table.spark, "surplus")
    duplicates_df = checkpointer.store(
        write_counts_df.withColumn("is_first", is_first).filter(duplicate_count > 0),
        surplus=total(duplicate_count),
    )
    if partitions := table.partitions_of(duplicates_df):
        df = table.read_partitions(partitions)
        duplicate_masks = materialize_masks(build_offset_masks(duplicates_df))
        # Only rows with duplicate or null message keys are shuffled. The rest are copied without a shuffle.
        first_rows_df = first_row(
            union_all(
                [
                    filter_in_masks(df, duplicate_masks),
                    df.filter(has_null_message_key()),
                ]
            ),
            OFFSET_ORDER,
            _STORED_ORDER,
        )
        deduplicated_df = first_rows_df.join(
            duplicates_df.filter("NOT is_first"),
            [*OFFSET_ORDER, *_STORED_ORDER],
            "left_anti",
        )
        table.rewrite(
            union_all(
                [
                    filter_not_in_masks(
                        df.filter(~has_null_message_key()), duplicate_masks
                    ),
                    deduplicated_df,
                ]
            ),
            partitions,
            rebalance=False,
        )
    return checkpointer.metrics["surplus"]


def _reload_missing_messages(
    lake: Lakehouse, topic: Topic, bronze_df: DataFrame, salt: str
) -> int:
    log, job = RunLog(lake), silver_job(topic)
    watermark = log.positions([job])[job].watermark
    is_due = col("ingested_at") <= timestamp_literal(watermark)
    # Find missing messages by key alone: at or before the watermark, not in silver, and with no later delivery pending.
    stored_or_pending_masks = union_all(
        [
            build_offset_masks(lake.silver(topic).read()),
            build_offset_masks(bronze_df.filter(~is_due)),
        ]
    )
    missing_masks = materialize_masks(
        subtract_masks(
            build_offset_masks(bronze_df.filter(is_due)), stored_or_pending_masks
        )
    )
    null_key_df = get_latest_deliveries(bronze_df.filter(has_null_message_key()))
    missing_df = union_all(
        [filter_in_masks(bronze_df, missing_masks), null_key_df]
    ).filter(is_due)
    stats = compute_delivery_stats(missing_df)
    if not stats.deliveries:
        return 0
    register_pending_deliveries(lake, topic, stats)
    with deduplicated(missing_df, extent=stats) as messages_df:
        (reloaded_count,) = store_messages(lake, {topic: messages_df}, salt, Lineage())
    # Log the reload, since gold only reads up to the last logged run.
    log.succeeded([LoadResult(job, watermark, watermark, reloaded_count)])
    return reloaded_count
