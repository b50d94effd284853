"""Trial runs of the star schema jobs: bootstrap, dimension and fact loads, and export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.clock import (
    FIVE_MINUTES,
    shift_timestamp,
    utc_day,
    window_start,
)
from tunelake.functions.events import total
from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.operators.frames import create_local_df, union_all
from tunelake.plans import measures
from tunelake.plans.bootstrap import bootstrap, describe_tables
from tunelake.plans.dimensions import (
    load_dim_song,
    load_dim_user,
    rebuild_dim_user,
    repair_dim_user,
)
from tunelake.plans.silver import load_silver
from tunelake.queries import trial
from tunelake.queries.trial import DEMO_SALT
from tunelake.session import cached, materialize, run_concurrently
from tunelake.sources.archive import read_table
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.table import is_public
from tunelake.topics import ACTIVITY_TOPICS, LISTENS, PAGE_VIEWS, TOPICS

# The measure summed as a checksum to verify that a fact table's copy is complete.
_CHECKSUMS = {}


def lakehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the lakehouse, populate three tables, bootstrap it again, and describe the catalog's tables."""
    lake = trial.create_trial_lakehouse(spark)
    bootstrap(lake)
    _restore_dimensions(lake, data_dir)
    lake.run_history.append(read_table(spark, data_dir, "job_run_history"))
    bootstrap(Lakehouse(spark, lake.root, lake.prefix))
    return describe_tables(lake)


def dim_song_load(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT, overwrite: bool = False
) -> DataFrame:
    """Load new songs into the prior song dimension and return the result."""
    lake = trial.create_trial_lakehouse(spark)
    lake.dim_song.append(read_table(spark, data_dir, "dim_song_prior"))
    for _ in trial.load_silver_in_batches(lake, data_dir, [LISTENS], salt):
        load_dim_song(lake, overwrite=overwrite)
    return lake.dim_song.read()


def dim_song_refresh(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Upsert every played song into the song dimension with the values from its latest listen."""
    return dim_song_load(spark, data_dir, salt, overwrite=True)


def dim_user_scd2_load(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    cuts: Sequence[datetime] = trial.RUN_CUTOFFS,
) -> DataFrame:
    """Apply several incremental SCD Type 2 loads to the prior user dimension and return the result."""
    lake = trial.create_trial_lakehouse(spark)
    lake.dim_user.append(read_table(spark, data_dir, "dim_user_prior"))
    for _ in trial.load_silver_in_batches(lake, data_dir, [LISTENS], salt, cuts):
        load_dim_user(lake)
    return lake.dim_user.read()


def dim_user_all_topics_load(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    cuts: Sequence[datetime] = trial.RUN_CUTOFFS[-1:],
) -> DataFrame:
    """Load a new user dimension from all four topics, capturing changes that don't appear in listens."""
    lake = trial.create_trial_lakehouse(spark)
    for _ in trial.load_silver_in_batches(lake, data_dir, TOPICS.values(), salt, cuts):
        load_dim_user(lake, TOPICS.values())
    return lake.dim_user.read()


def dim_user_history_rebuild(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Rebuild the user dimension from all page views in event-time order."""
    lake = trial.create_trial_lakehouse(spark)
    rebuild_dim_user(lake, read_table(spark, data_dir, PAGE_VIEWS.name), salt)
    return lake.dim_user.read()


def dim_user_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair duplicate versions, extra current rows and validity gaps in the prior user dimension."""
    lake = trial.create_trial_lakehouse(spark)
    lake.dim_user.append(read_table(spark, data_dir, "dim_user_prior"))
    repair_dim_user(lake)
    return lake.dim_user.read()


def _restore_dimensions(lake: Lakehouse, data_dir: str) -> None:
    tables = (lake.dim_song, lake.dim_user)
    run_concurrently(
        lake.spark,
        (
            partial(t.append, read_table(lake.spark, data_dir, f"{t.name}_prior"))
            for t in tables
        ),
    )
