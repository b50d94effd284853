"""Type 2 slowly changing dimensions (SCD2), tracked with `start_date`, `end_date` and `is_current`.

Attribute comparisons are exact and null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, exists, lit, struct, when

from tunelake.functions.clock import HOUR, window_start
from tunelake.operators.frames import union_all
from tunelake.operators.timeline import with_ordered_scans, next_row, previous_row
from tunelake.session import materialize


def detect_scd2_changes(
    current: DataFrame, updates: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Flag each key's update with `opens` if no current version matches it, and `closes` if any differs."""
    values = struct(*attributes)
    combined = union_all(
        [
            current.select(key, values.alias("old")),
            updates.select(key, values.alias("new")),
        ]
    )
    per_key = combined.groupBy(key).agg(
        collect_set("old").alias("old"), F.max("new").alias("new")
    )
    opens = ~exists("old", lambda old: old == col("new"))
    closes = exists("old", lambda old: old != col("new"))
    return per_key.filter(col("new").isNotNull()).select(
        key, "new.*", opens.alias("opens"), closes.alias("closes")
    )


def apply_scd2_changes(
    versions: DataFrame,
    changes: DataFrame,
    key: str,
    attributes: Sequence[str],
    effective_at: Column,
) -> DataFrame:
    """Apply the changes flagged by `detect_scd2_changes` to the existing versions.

    Current versions that differ from the update are closed at `effective_at`. If none matches the update,
    a new version starts at the same timestamp, leaving no gap.
    """
    new_states = changes.filter("closes").select(
        key, struct(*attributes).alias("_state")
    )
    is_outdated = col("is_current") & (col("_state") != struct(*attributes))
    closed = versions.join(new_states, key, "left").withColumns(
        {
            "end_date": when(is_outdated, effective_at).otherwise(col("end_date")),
            "is_current": when(is_outdated, False).otherwise(col("is_current")),
        }
    )
    opened = changes.filter("opens").select(
        key,
        *attributes,
        effective_at.alias("start_date"),
        lit(True).alias("is_current"),
    )
    return union_all([closed.drop("_state"), opened])


def build_scd2_versions(
    states: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build a gapless SCD2 history from observed states, which must be unique per key and `start_date`.

    Consecutive duplicate states are dropped; reverting to an earlier state creates a new version.
    """
    scan_args = ([key], ["start_date"], window_start("start_date", HOUR))
    with_previous = with_ordered_scans(
        states.select(key, *attributes, "start_date"),
        *scan_args,
        _before=previous_row(*attributes),
    )
    changes = with_previous.filter(
        ~col("_before").eqNullSafe(struct(*attributes))
    ).drop("_before")
    return with_ordered_scans(
        materialize(changes, "changes"), *scan_args, _after=next_row("start_date")
    ).select(
        key,
        *attributes,
        "start_date",
        col("_after.start_date").alias("end_date"),
        col("_after").isNull().alias("is_current"),
    )
