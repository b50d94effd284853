"""Command-line argument parsing and command dispatch."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tunelake.cli import loads, streams, upkeep
from tunelake.cli.commands import Command
from tunelake.plans.gates import GateClosed
from tunelake.session import build_session
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.table import StorageConfig

logger = logging.getLogger(__name__)

COMMANDS = [
    item
    for module in (loads, streams, upkeep)
    for item in vars(module).values()
    if isinstance(item, Command)
]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tunelake", description="Run a job on a lakehouse.")
    parser.add_argument(
        "--root", required=True, help="the folder that holds the lakehouse"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the names of its catalog namespaces"
    )
    parser.add_argument(
        "--catalog",
        default=StorageConfig().catalog,
        help="the catalog that lists its tables",
    )
    parser.add_argument(
        "--format", default=StorageConfig().format, help="the file format of its tables"
    )
    parser.add_argument(
        "--config", help="a JSON file with `rundate` and `max_timestamp`"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.handler.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(handler=command.handler)
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on an error or a failed quality gate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tunelake").setLevel(logging.INFO)
    try:
        spark = spark or build_session(f"tunelake {args.command}")
        args.handler(
            Lakehouse(
                spark, args.root, args.prefix, StorageConfig(args.catalog, args.format)
            ),
            args,
        )
    except GateClosed as exc:
        logger.error("gate closed: %s", exc)
        return 1
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0
