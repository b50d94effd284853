"""Jobs that handle data subject requests for erasure and access."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    explode,
    get_json_object,
    lit,
    regexp_extract_all,
    sha2,
    split,
    struct,
    when,
)

from tunelake.functions.events import all_not_null
from tunelake.functions.masking import PII_COLUMNS
from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.operators.frames import union_labelled
from tunelake.operators.skew import join_lookup
from tunelake.session import cached, run_concurrently
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.layout import hash_bucket
from tunelake.sources.table import Table
from tunelake.topics import Topic

logger = logging.getLogger(__name__)

ERASE = "erase"
ACCESS = "access"

_EXPORT_BUCKETS = 16
_EXPORT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_USER_ID_PATTERN = r'"userId"\s*:\s*"?(0|-?[1-9][0-9]*)(?![0-9])'


def get_requesters(requests: DataFrame, kind: str) -> DataFrame:
    """Return each distinct `user_id` with a request of the given kind, flagged with `_asked`."""
    matching_df = requests.filter((col("kind") == kind) & all_not_null("user_id"))
    return matching_df.select("user_id").distinct().withColumn("_asked", lit(True))


def erase_users(
    lake: Lakehouse, requests: DataFrame, topics: Iterable[Topic]
) -> dict[str, int]:
    """Apply erasure requests to every table that stores PII. Return the affected row count per table.

    The vault is purged last, so that a silver run between the steps can't reinsert erased users.
    """
    purge_tasks = {}
    for topic in topics:
        purge_tasks[lake.bronze(topic).name] = partial(
            purge_bronze, lake, topic, requests
        )
        purge_tasks[lake.dead_letters(topic).name] = partial(
            purge_dead_letters, lake, topic, requests
        )
    affected_counts = dict(
        zip(purge_tasks, run_concurrently(lake.spark, purge_tasks.values()))
    )
    return affected_counts | {lake.vault.name: erase_from_vault(lake, requests)}


def erase_from_vault(lake: Lakehouse, requests: DataFrame) -> int:
    """Delete the vault rows of users who requested erasure, so their pseudonyms can no longer be looked up.

    Only affected partitions are rewritten. Returns the number of rows deleted.
    """
    vault = lake.vault.prepare()
    erased_df = get_requesters(requests, ERASE)
    partition_counts = vault.partitions_of(
        join_lookup(vault.read(), erased_df, "user_id").filter("_asked")
    )
    if partition_counts:
        flagged_df = join_lookup(
            vault.read_partitions(partition_counts), erased_df, "user_id"
        )
        vault.rewrite(
            flagged_df.filter(~all_not_null("_asked")).drop("_asked"), partition_counts
        )
    _warn_of_orphaned_folders(vault)
    return sum(partition_counts.values())


def purge_bronze(lake: Lakehouse, topic: Topic, requests: DataFrame) -> int:
    """Nullify erased users' PII in a bronze table, so that a reload can't restore them to the vault.

    Their rows remain as guest events. Only affected partitions are rewritten. Returns the updated row count.
    """
    erased_df = get_requesters(requests, ERASE).withColumnRenamed("user_id", "_owner")
    return _nullify_erased_columns(
        lake.bronze(topic), erased_df, col("user_id"), PII_COLUMNS
    )


def purge_dead_letters(lake: Lakehouse, topic: Topic, requests: DataFrame) -> int:
    """Nullify erased users' PII in dead letters like `purge_bronze`, along with the raw payload.

    A payload may be too malformed to yield `user_id`, or contain several, so every ID in the raw text is checked.
    """
    table = lake.dead_letters(topic)
    if not table.exists():
        return 0
    payload_user_ids = regexp_extract_all("corrupt_record", lit(_USER_ID_PATTERN), 1)
    user_ids_csv = concat_ws(
        ",", col("user_id").cast("string"), array_distinct(payload_user_ids)
    )
    owner_key = sha2(user_ids_csv, 256)
    user_id = explode(split(user_ids_csv, ",").try_cast("array<bigint>"))
    owners_df = (
        table.prepare()
        .read()
        .select(owner_key.alias("_owner"), user_id.alias("user_id"))
        .distinct()
    )
    erased_df = (
        owners_df.join(get_requesters(requests, ERASE), "user_id")
        .drop("user_id")
        .distinct()
    )
    with cached(erased_df):
        return _nullify_erased_columns(
            table, erased_df, owner_key, (*PII_COLUMNS, "corrupt_record")
        )


def _nullify_erased_columns(
    table: Table, erased_df: DataFrame, owner_key: Column, columns: tuple[str, ...]
) -> int:
    """Set `columns` to null in rows whose `owner_key` matches an `_owner` in `erased_df`."""
    if not table.exists():
        return 0

    def flag_erased_rows(df: DataFrame) -> DataFrame:
        return join_lookup(
            df.withColumn("_owner", owner_key), erased_df, "_owner"
        ).drop("_owner")

    partition_counts = table.partitions_of(
        flag_erased_rows(table.prepare().read()).filter("_asked")
    )
    if partition_counts:
        redacted_cols = {
            column: when(~all_not_null("_asked"), col(column)) for column in columns
        }
        table.rewrite(
            flag_erased_rows(table.read_partitions(partition_counts))
            .withColumns(redacted_cols)
            .drop("_asked"),
            partition_counts,
        )
    _warn_of_orphaned_folders(table)
    return sum(partition_counts.values())


def _warn_of_orphaned_folders(table: Table) -> None:
    for folder in table.leftovers():
        logger.warning(
            "a crashed run left %s, which may hold erased people; delete it", folder
        )


def get_subject_records(
    requests: DataFrame,
    bronze_dfs: Mapping[str, DataFrame],
    vault_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Return all unmasked events and vault rows for users who requested access, labelled by `source`."""
    requesters_df = get_requesters(requests, ACCESS)
    records_by_source = {
        name: _get_latest_user_deliveries(requesters_df, deliveries_df).withColumn(
            "recorded_at", col("ingested_at")
        )
        for name, deliveries_df in bronze_dfs.items()
    }
    for name, vault_df in vault_dfs.items():
        matched_df = (
            join_lookup(vault_df, requesters_df, "user_id")
            .filter("_asked")
            .drop("_asked")
        )
        records_by_source[name] = matched_df.withColumn(
            "recorded_at", col("updated_at")
        )
    return union_labelled(records_by_source, "source")


def _get_latest_user_deliveries(
    users_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return each message's latest delivery if it belongs to one of the given users.

    Deduplication includes the keys of other users' deliveries, since one of them may be the latest.
    """
    record = when(col("_asked"), struct(*deliveries_df.columns)).alias("record")
    return (
        get_latest_deliveries(join_lookup(deliveries_df, users_df, "user_id"), record)
        .filter(all_not_null("record"))
        .select("record.*")
    )


def write_subject_export(records_df: DataFrame, export_path: str) -> DataFrame:
    """Write records as JSON Lines to a new directory, bucketed by user, and read them back."""
    bucketed_df = records_df.withColumn(
        "user_bucket", hash_bucket("user_id", _EXPORT_BUCKETS)
    )
    sorted_df = bucketed_df.hint("rebalance", "user_bucket").sortWithinPartitions(
        "user_bucket", "user_id", "recorded_at"
    )
    sorted_df.write.partitionBy("user_bucket").options(**_EXPORT_OPTIONS).json(
        export_path
    )
    return (
        records_df.sparkSession.read.schema(records_df.schema)
        .options(**_EXPORT_OPTIONS)
        .json(export_path)
        .drop("user_bucket")
    )


def read_subject_export(
    spark: SparkSession, export_path: str, user_id: int
) -> DataFrame:
    """Read one user's exported JSON lines into a `record` column, scanning only that user's bucket."""
    user_id_literal = lit(user_id).cast("bigint")
    lines_df = spark.read.schema("record string, user_bucket int").text(export_path)
    bucket_df = lines_df.filter(
        col("user_bucket") == hash_bucket(user_id_literal, _EXPORT_BUCKETS)
    )
    return bucket_df.filter(
        get_json_object("record", "$.user_id").cast("bigint") == user_id_literal
    ).select("record")
