"""Trial runs of the silver load, its quality gate and its schedule."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunelake.operators.deliveries import MESSAGE_KEY, get_latest_deliveries
from tunelake.operators.frames import create_local_df, union_labelled
from tunelake.plans.reconciliation import audit_silver
from tunelake.plans.run_log import LoadResult, RunLog
from tunelake.plans.silver import load_silver, mask_events
from tunelake.plans.vault import read_vault
from tunelake.queries import trial
from tunelake.queries.trial import DEMO_SALT
from tunelake.sources.archive import ArchivedTable, read_table, read_topics
from tunelake.topics import ACTIVITY_TOPICS, LISTENS, PAGE_VIEWS, Topic


def bronze_to_silver(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Run an initial silver load and return one typed, masked row per message.

    The load also populates the vault and logs the run.
    """
    lake = trial.create_trial_lakehouse(spark)
    load_silver(lake, salt, bronze=_archived_bronze(spark, data_dir))
    return trial.read_topic_tables(lake.silver, (PAGE_VIEWS, LISTENS))


def silver_catch_up(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Resume the silver load from existing run history and return the loaded rows with old and new watermarks."""
    lake = trial.create_trial_lakehouse(spark)
    lake.run_history.append(read_table(spark, data_dir, "job_run_history"))
    load_results = load_silver(lake, salt, bronze=_archived_bronze(spark, data_dir))
    watermarks = create_local_df(
        spark,
        ((result.job.name, result.after, result.through) for result in load_results),
        "topic string, old_watermark timestamp, new_watermark timestamp",
    )
    silver_df = trial.read_topic_tables(lake.silver, ACTIVITY_TOPICS)
    return silver_df.select(
        "topic", *MESSAGE_KEY, "ingested_at", "ts", "user_pseudo_id"
    ).join(watermarks, "topic")


def silver_crash_recovery(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    cuts: Sequence[datetime] = trial.RUN_CUTOFFS,
) -> DataFrame:
    """Simulate a crash in the second incremental load, after writing but before logging, then retry it.

    Returns each silver message with the number of the run that wrote it.
    """
    lake = trial.create_trial_lakehouse(spark)
    bronze = _archived_bronze(spark, data_dir)
    for run_number, cutoff in enumerate([*cuts, None], start=1):
        if run_number == 2:
            with suppress(_SimulatedCrash):
                load_silver(
                    lake,
                    salt,
                    bronze=bronze,
                    before=cutoff,
                    run_id=str(run_number),
                    log=_CrashingRunLog(lake),
                )
        load_silver(lake, salt, bronze=bronze, before=cutoff, run_id=str(run_number))
    silver_df = union_labelled(
        {topic.name: lake.silver(topic).read() for topic in ACTIVITY_TOPICS}
    )
    run_number_col = col("_pipeline_run_id").cast("int").alias("run_no")
    return silver_df.select(
        "topic", *MESSAGE_KEY, "ingested_at", run_number_col, "user_pseudo_id"
    )


def silver_completeness_audit(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    before: datetime = trial.RUN_CUTOFFS[-1],
) -> DataFrame:
    """Reconcile bronze with silver after a load that resumes from the run history and stops at `before`.

    The trial's silver tables start empty, so messages the history records as loaded are reported as lost.
    """
    lake = trial.create_trial_lakehouse(spark)
    bronze = _archived_bronze(spark, data_dir)
    lake.run_history.append(read_table(spark, data_dir, "job_run_history"))
    load_silver(lake, salt, bronze=bronze, before=before)
    return audit_silver(lake, ACTIVITY_TOPICS, bronze=bronze)


def _archived_bronze(
    spark: SparkSession, data_dir: str
) -> Callable[[Topic], ArchivedTable]:
    return cache(lambda topic: ArchivedTable(spark, data_dir, topic.name))


class _SimulatedCrash(RuntimeError):
    """Failure injected by the crash recovery trial."""


class _CrashingRunLog(RunLog):
    def succeeded(self, loads: Iterable[LoadResult]) -> None:
        raise _SimulatedCrash("stopped after writing silver, as a recovery drill")
