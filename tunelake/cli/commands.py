"""Helpers for declaring CLI commands, plus shared options and settings."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, NamedTuple

from tunelake.plans import run_config
from tunelake.plans.run_log import RunLog
from tunelake.sources.lakehouse import Lakehouse
from tunelake.topics import ACTIVITY_TOPICS, TOPICS, Topic

# Read secrets from environment variables to keep them out of process lists and scheduler logs.
SALT_ENV_VAR = "TUNELAKE_SALT"
NEW_SALT_ENV_VAR = "TUNELAKE_NEW_SALT"
PASSWORD_ENV_VAR = "TUNELAKE_JDBC_PASSWORD"

Handler = Callable[[Lakehouse, Namespace], None]


class Option:
    """A command argument, defined by the name and settings passed to `ArgumentParser.add_argument`."""

    def __init__(self, name: str, **settings: Any):
        self.name = name
        self.settings = settings


class Command(NamedTuple):
    """A CLI command named after its handler, with the handler's docstring as its help text."""

    handler: Handler
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.handler.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Handler], Command]:
    return lambda handler: Command(handler, options)


TOPICS_OPTION = Option(
    "--topics",
    nargs="+",
    choices=TOPICS,
    default=[topic.name for topic in ACTIVITY_TOPICS],
)
NOW_OPTION = Option(
    "--now", type=run_config.parse_time, help="the time to take as the present (UTC)"
)
DAYS_OPTION = Option("--days", type=int, default=1, help="how many UTC days to check")


def topics(args: Namespace) -> list[Topic]:
    return [TOPICS[name] for name in args.topics]


def now(args: Namespace) -> datetime:
    return args.now or datetime.now(UTC)


def get_run_log(lake: Lakehouse, args: Namespace) -> RunLog:
    return RunLog(lake, run_config.resolve_default_watermark(args.config))


def get_salt(env_var: str = SALT_ENV_VAR) -> str:
    if not os.environ.get(env_var):
        raise ValueError(
            f"set the environment variable {env_var} to the pseudonym salt"
        )
    return os.environ[env_var]
