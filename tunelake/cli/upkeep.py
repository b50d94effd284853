"""CLI commands for repairs, table maintenance, privacy requests and ad hoc queries."""

from __future__ import annotations

import logging
from argparse import Namespace
from datetime import UTC, datetime, time

from tunelake.cli.commands import (
    DAYS_OPTION,
    NEW_SALT_ENV_VAR,
    NOW_OPTION,
    TOPICS_OPTION,
    Option,
    command,
    now,
    get_salt,
    topics,
)
from tunelake.functions.clock import DAY, MICROSECOND, floor_to_window
from tunelake.plans import (
    adoption,
    compaction,
    dead_letters,
    dimensions,
    privacy,
    reconciliation,
    repair,
    rotation,
    run_config,
)
from tunelake.plans.facts import FACTS, USER_ACTIVITY, backfill_day
from tunelake.plans.gates import GateClosed
from tunelake.plans.sketches import write_daily_sketches
from tunelake.plans.vault import compact_vault, import_vault, read_stored_identities
from tunelake.queries.catalogue import QUERIES
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.layout import Layout
from tunelake.topics import PAGE_VIEWS, TOPICS

logger = logging.getLogger(__name__)

_MEGABYTE = 1024 * 1024
_RUN_DATE_OPTION = Option(
    "--rundate", help="the UTC day, YYYY-MM-DD; taken from the config file if left out"
)
_REQUESTS_OPTION = Option(
    "--requests",
    required=True,
    help="a Parquet table of privacy requests, with user_id and kind",
)


@command(
    Option("table", help="such as gold.dim_user"),
    Option("--source", help="a folder of plain Parquet files"),
    Option(
        "--source-table",
        help="the name of a catalog table instead; its copy is checked against it",
    ),
)
def adopt(lake: Lakehouse, args: Namespace) -> None:
    """Migrate a table from a legacy pipeline. Migrating its run history preserves its watermarks."""
    tables = adoption.get_migratable_tables(lake)
    if args.table not in tables or bool(args.source) == bool(args.source_table):
        raise ValueError(
            f"give either --source or --source-table, and one of {', '.join(tables)}"
        )
    is_vault = tables[args.table] is lake.vault
    if args.source_table:
        sources = {args.table: args.source_table}
        migrated_count = (
            adoption.migrate_catalog_tables(
                lake, sources, get_salt() if is_vault else None
            )[args.table]
            or 0
        )
    else:
        source_df = lake.spark.read.option("mergeSchema", "true").parquet(args.source)
        if is_vault:
            migrated_count = import_vault(
                lake,
                adoption.normalize_column_names(source_df).drop("user_pseudo_id"),
                get_salt(),
            )
        else:
            migrated_count = adoption.migrate_table(tables[args.table], source_df)
    logger.info("%s: %d rows", args.table, migrated_count)


@command(Option("fact", choices=FACTS), _RUN_DATE_OPTION)
def backfill(lake: Lakehouse, args: Namespace) -> None:
    """Recompute one day of a fact table from silver."""
    day = run_config.resolve_run_date(args.rundate, args.config)
    logger.info(
        "%s now has %d rows for %s",
        args.fact,
        backfill_day(lake, FACTS[args.fact], day),
        day,
    )


@command(TOPICS_OPTION, NOW_OPTION, DAYS_OPTION)
def audit_silver(lake: Lakehouse, args: Namespace) -> None:
    """Fail if bronze messages from recent days, including today, are missing or duplicated in silver."""
    since = floor_to_window(now(args), DAY) - (args.days - 1) * DAY
    discrepancies = (
        reconciliation.audit_silver(lake, topics(args), since)
        .filter("lost > 0 OR doubled > 0")
        .collect()
    )
    if discrepancies:
        raise GateClosed(
            "; ".join(
                f"{r.topic} on {r.day}: {r.lost} lost, {r.doubled} doubled"
                for r in discrepancies
            )
        )


@command(TOPICS_OPTION)
def repair_silver(lake: Lakehouse, args: Namespace) -> None:
    """Deduplicate silver and load missing messages. Pause silver jobs while this runs."""
    for topic in topics(args):
        logger.info(
            "%s: %d rows removed, %d loaded",
            topic.name,
            *repair.repair_silver(lake, topic, get_salt()),
        )


@command(
    Option("fact", choices=FACTS),
    NOW_OPTION,
    DAYS_OPTION,
    Option("--repair", action="store_true", help="backfill wrong days"),
)
def audit_fact(lake: Lakehouse, args: Namespace) -> None:
    """Reconcile a fact table with silver through yesterday, and either fail on or backfill mismatched days."""
    today = floor_to_window(now(args), DAY)
    drift_df = reconciliation.audit_fact_drift(
        lake, FACTS[args.fact], today - args.days * DAY, today
    )
    mismatched_days = sorted(
        row.day for row in drift_df.filter("wrong_rows > 0").collect()
    )
    if mismatched_days and not args.repair:
        raise GateClosed(
            f"{args.fact} differs from silver on {', '.join(map(str, mismatched_days))}"
        )
    for day in mismatched_days:
        logger.info(
            "%s now has %d rows for %s",
            args.fact,
            backfill_day(lake, FACTS[args.fact], day),
            day,
        )


@command(_RUN_DATE_OPTION)
def sketch_users(lake: Lakehouse, args: Namespace) -> None:
    """Write the user sketches for one day."""
    start = datetime.combine(
        run_config.resolve_run_date(args.rundate, args.config), time(), UTC
    )
    write_daily_sketches(
        lake,
        lake.silver(PAGE_VIEWS).read_range(
            "ingested_at", start, start + DAY - MICROSECOND
        ),
    )


@command(
    TOPICS_OPTION,
    NOW_OPTION,
    Option("--target-mb", type=int, default=compaction.TARGET_FILE_BYTES // _MEGABYTE),
)
def compact(lake: Lakehouse, args: Namespace) -> None:
    """Compact the vault and the small files from past days in the event, fact and run history tables."""
    today = now(args).astimezone(UTC).date()
    compact_vault(lake, before=today)
    tables = [
        layer(topic)
        for topic in topics(args)
        for layer in (lake.bronze, lake.dead_letters, lake.silver)
    ]
    for table in (
        *tables,
        *(fact.table(lake) for fact in FACTS.values()),
        lake.run_history,
    ):
        results = compaction.compact(table, args.target_mb * _MEGABYTE, before=today)
        logger.info(
            "%s: %d fewer files",
            table.identifier,
            sum(r.files_before - r.files_after for r in results),
        )


@command(TOPICS_OPTION)
def replay_dead_letters(lake: Lakehouse, args: Namespace) -> None:
    """Replay repairable dead letters into bronze. Stop ingestion while this runs."""
    for topic in topics(args):
        logger.info(
            "%s: %d messages repaired",
            topic.name,
            dead_letters.replay_dead_letters(lake, topic),
        )


@command()
def repair_dim_user(lake: Lakehouse, _: Namespace) -> None:
    """Remove duplicate versions, extra current rows and gaps from the user dimension."""
    logger.info("%d versions remain", dimensions.repair_dim_user(lake))


@command()
def rebuild_dim_user(lake: Lakehouse, _: Namespace) -> None:
    """Rebuild the user dimension from all bronze page views in event-time order."""
    source = lake.bronze(PAGE_VIEWS)
    if not source.exists():
        raise ValueError(f"there is no table {source.identifier} to rebuild from")
    logger.info(
        "%d versions built",
        dimensions.rebuild_dim_user(lake, source.read(), get_salt()),
    )


@command(_REQUESTS_OPTION)
def erase(lake: Lakehouse, args: Namespace) -> None:
    """Apply erasure requests to bronze, the dead-letter tables and the vault. Stop ingestion while this runs."""
    for table, row_count in privacy.erase_users(
        lake, lake.spark.read.parquet(args.requests), TOPICS.values()
    ).items():
        logger.info("%s: %d rows", table, row_count)


@command(
    _REQUESTS_OPTION,
    Option("--output", required=True, help="a new folder for the JSON lines"),
)
def access_export(lake: Lakehouse, args: Namespace) -> None:
    """Export bronze and vault records for data subject access requests."""
    bronze_dfs = {name: lake.bronze(topic).read() for name, topic in TOPICS.items()}
    vault_dfs = {lake.vault.name: read_stored_identities(lake)}
    privacy.write_subject_export(
        privacy.get_subject_records(
            lake.spark.read.parquet(args.requests), bronze_dfs, vault_dfs
        ),
        args.output,
    )


@command(_REQUESTS_OPTION)
def rotate_salt(lake: Lakehouse, args: Namespace) -> None:
    """Rekey silver events, the user dimension and the activity fact with a new salt, writing to new tables."""
    requests_df = lake.spark.read.parquet(args.requests)
    pseudonym_mapping = rotation.build_pseudonym_mapping(
        lake.vault.read(), requests_df, get_salt(), get_salt(NEW_SALT_ENV_VAR)
    )
    for table in (
        lake.dim_user,
        USER_ACTIVITY.table(lake),
        *map(lake.silver, TOPICS.values()),
    ):
        if table.exists():
            result = rotation.rotate_table(table, pseudonym_mapping)
            logger.info(
                "%s: %d rows, %d in quarantine",
                result.rekeyed.name,
                result.rekeyed_rows,
                result.quarantined_rows,
            )


@command(
    Option("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)),
    Option(
        "--data",
        required=True,
        help="a folder with one <table>.parquet per input table",
    ),
)
def query(lake: Lakehouse, args: Namespace) -> None:
    """Run a named query over an archive, and store its result in the sandbox namespace."""
    result_df = QUERIES[args.name](lake.spark, args.data)
    table = lake.table(
        "sandbox", args.name, ", ".join(map(" ".join, result_df.dtypes)), Layout()
    )
    logger.info("%d rows in %s", table.overwrite(result_df), table.location)
    table.read().show(truncate=40)
