"""Commands for scheduled batch loads and their data quality gates."""

from __future__ import annotations

import logging
import os
from argparse import Namespace
from datetime import datetime, timedelta

from tunelake.cli.commands import (
    DAYS_OPTION,
    NOW_OPTION,
    PASSWORD_ENV_VAR,
    TOPICS_OPTION,
    Option,
    command,
    now,
    get_run_log,
    get_salt,
    topics,
)
from tunelake.functions.clock import FIVE_MINUTES, floor_to_window
from tunelake.plans import bootstrap as setup
from tunelake.plans import chains, gates
from tunelake.plans.dimensions import load_dim_song, load_dim_user
from tunelake.plans.export import export_changes, export_tables, require_success
from tunelake.plans.facts import FACTS, gold_tables, load_fact
from tunelake.plans.silver import load_silver
from tunelake.plans.vault import load_vault
from tunelake.sources.jdbc import Database
from tunelake.sources.lakehouse import Lakehouse
from tunelake.topics import LISTENS, TOPICS

logger = logging.getLogger(__name__)

_SETTLE_OPTION = Option(
    "--settle-seconds",
    type=int,
    default=60,
    help="leave arrivals younger than this for later",
)
_SNAPSHOT_OPTION = Option(
    "--snapshot",
    action="store_true",
    help="keep each load's result as a numbered version",
)
_RETRY_OPTION = Option(
    "--retry-seconds",
    type=int,
    default=chains.RETRY_DELAY.seconds,
    help="pause before the second try",
)
_DATABASE_OPTIONS = (
    Option("--jdbc-url", required=True),
    Option("--jdbc-user", help=f"the password is read from {PASSWORD_ENV_VAR}"),
    Option("--jdbc-class", help="the JDBC class, if it can't be told from the address"),
    Option(
        "--connections",
        type=int,
        default=Database.connections,
        help="the most connections per table",
    ),
    Option(
        "--changes-only",
        action="store_true",
        help="send only the fact windows loaded since the last export",
    ),
)


@command()
def bootstrap(lake: Lakehouse, _: Namespace) -> None:
    """Create the namespaces, gold tables and run history table if they do not exist."""
    setup.bootstrap(lake)


@command(
    TOPICS_OPTION,
    NOW_OPTION,
    Option(
        "--threshold",
        type=float,
        default=gates.ALERT_PERCENT,
        help="percent of dead letters",
    ),
    Option("--hours", type=float, default=1),
)
def dlq_gate(lake: Lakehouse, args: Namespace) -> None:
    """Fail if a topic's recent dead-letter rate exceeds the threshold."""
    gates.require_few_dead_letters(
        lake, now(args), topics(args), args.hours, args.threshold
    )


@command(
    TOPICS_OPTION,
    NOW_OPTION,
    DAYS_OPTION,
    Option("--min-rows", type=int, default=gates.MIN_ROWS),
    Option("--max-null-rate", type=float, default=gates.MAX_NULL_RATE),
    Option(
        "--max-lag-minutes",
        type=float,
        default=gates.MAX_LAG.seconds / 60,
        help="how far silver may be behind",
    ),
)
def quality_gate(lake: Lakehouse, args: Namespace) -> None:
    """Fail if silver is stale, or has too few rows or too many null pseudonyms in recent days."""
    max_lag = timedelta(minutes=args.max_lag_minutes)
    gates.require_fit_silver(
        lake,
        now(args),
        topics(args),
        args.days,
        args.min_rows,
        args.max_null_rate,
        max_lag,
    )


@command(TOPICS_OPTION, NOW_OPTION, _SETTLE_OPTION)
def silver(lake: Lakehouse, args: Namespace) -> None:
    """Load new bronze rows into silver and the PII vault."""
    load_silver(
        lake,
        get_salt(),
        topics(args),
        before=_get_load_cutoff(args),
        log=get_run_log(lake, args),
    )


@command(TOPICS_OPTION, NOW_OPTION, _SETTLE_OPTION)
def vault(lake: Lakehouse, args: Namespace) -> None:
    """Load new bronze rows into the PII vault only, for use when a streaming job writes silver."""
    load_vault(
        lake,
        get_salt(),
        topics(args),
        before=_get_load_cutoff(args),
        log=get_run_log(lake, args),
    )


@command(
    Option(
        "--overwrite-songs",
        action="store_true",
        help="update known songs from their newest listen",
    ),
    Option(
        "--topics",
        nargs="+",
        choices=TOPICS,
        default=[LISTENS.name],
        help="where to look for users",
    ),
)
def dimensions(lake: Lakehouse, args: Namespace) -> None:
    """Load new silver rows into the song and user dimensions."""
    load_dim_song(lake, overwrite=args.overwrite_songs, log=get_run_log(lake, args))
    load_dim_user(lake, topics(args), log=get_run_log(lake, args))


@command(
    Option("--facts", nargs="+", choices=FACTS, default=list(FACTS)), _SNAPSHOT_OPTION
)
def facts(lake: Lakehouse, args: Namespace) -> None:
    """Merge new silver rows into the fact tables."""
    for name in args.facts:
        load_fact(
            lake, FACTS[name], snapshot=args.snapshot, log=get_run_log(lake, args)
        )


@command(*_DATABASE_OPTIONS)
def export(lake: Lakehouse, args: Namespace) -> None:
    """Export the gold tables to the reporting database, replacing the existing copies."""
    if args.changes_only:
        results = export_changes(lake, _build_database(args), get_run_log(lake, args))
    else:
        results = export_tables(gold_tables(lake), _build_database(args))
    for result in require_success(results):
        logger.info("%s: %s", result.table_name, result.status)


@command(
    TOPICS_OPTION,
    NOW_OPTION,
    _SETTLE_OPTION,
    _RETRY_OPTION,
    Option(
        "--threshold",
        type=float,
        default=gates.BLOCK_PERCENT,
        help="percent of dead letters",
    ),
)
def silver_run(lake: Lakehouse, args: Namespace) -> None:
    """Run the dead-letter gate, load silver and the PII vault, then load both dimensions."""
    chains.run_silver_chain(
        lake,
        get_salt(),
        now(args),
        topics(args),
        block_percent=args.threshold,
        before=_get_load_cutoff(args),
        retry_delay=timedelta(seconds=args.retry_seconds),
        log=get_run_log(lake, args),
    )


@command(*_DATABASE_OPTIONS, _SNAPSHOT_OPTION, _RETRY_OPTION)
def gold_run(lake: Lakehouse, args: Namespace) -> None:
    """Load the three fact tables, then export to the reporting database."""
    chains.run_gold_chain(
        lake,
        _build_database(args),
        snapshot=args.snapshot,
        changes_only=args.changes_only,
        retry_delay=timedelta(seconds=args.retry_seconds),
        log=get_run_log(lake, args),
    )


def _get_load_cutoff(args: Namespace) -> datetime:
    """Return a cutoff that excludes batches started mid-run, aligned to a window boundary so fact loads only append."""
    return floor_to_window(
        now(args) - timedelta(seconds=args.settle_seconds), FIVE_MINUTES
    )


def _build_database(args: Namespace) -> Database:
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(
        args.jdbc_url, args.jdbc_user, password, args.jdbc_class, args.connections
    )
