"""Read the optional JSON config file that sets the run date and default watermark.

{"rundate": "2025-03-15", "max_timestamp": "2025-01-01 00:00:00"}
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from pathlib import Path

from tunelake.plans.run_log import DEFAULT_WATERMARK

DEFAULT_RUN_DATE = date(1900, 1, 1)


def resolve_run_date(
    run_date: str | None = None, config_file: str | None = None
) -> date:
    """Return `run_date` as a date, falling back to the config's `rundate`, then to `DEFAULT_RUN_DATE`."""
    text = run_date or _read_config(config_file).get("rundate")
    return date.fromisoformat(text) if text else DEFAULT_RUN_DATE


def resolve_default_watermark(config_file: str | None = None) -> datetime:
    """Return the watermark for jobs with no run history: the config's `max_timestamp`, or `DEFAULT_WATERMARK`."""
    text = _read_config(config_file).get("max_timestamp")
    return parse_time(text) if text else DEFAULT_WATERMARK


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_config(config_file: str | None) -> dict[str, str]:
    """Read the config file, returning an empty dict if it is missing. Malformed JSON raises an error."""
    if config_file is None or not Path(config_file).exists():
        return {}
    return json.loads(Path(config_file).read_text(encoding="utf-8"))
