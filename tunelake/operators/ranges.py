"""Event totals over time ranges relative to probe rows, without a range join.

Joining on the key and filtering by time pairs every probe of a hot key with all of its events.
Instead, range boundaries are sorted together with the events, and each total is the difference
between two running sums, so the cost stays linear.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    when,
)

from tunelake.functions.clock import HOUR, shift_timestamp, window_start
from tunelake.operators.frames import union_all
from tunelake.operators.skew import salt_bucket
from tunelake.operators.timeline import with_ordered_scans, next_value, running_sum


def with_range_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    ranges: Mapping[str, tuple[timedelta, timedelta]],
) -> DataFrame:
    """Add to each probe row the totals of the events with the same key in each time range.

    A range is a pair of offsets from the probe's timestamp, start inclusive and end exclusive. It adds
    a `<measure>_<range>` column per measure, and `first_<range>`, the timestamp of its first event.

    Keys and timestamps must be non-null. Measures must be integers or decimals so that subtraction is
    exact. Events and probes are both pre-aggregated to one row per key and timestamp before sorting.
    """
    event_totals = (
        events.groupBy(*keys, col(time_col).alias("_at"))
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumn("_event_at", col("_at"))
    )
    range_bounds = array(
        *(
            struct(
                lit(name).alias("_range"),
                lit(is_end).alias("_is_end"),
                shift_timestamp(time_col, offset).alias("_at"),
            )
            for name, (start, end) in ranges.items()
            for is_end, offset in ((False, start), (True, end))
        )
    )
    salted = probes.withColumn("_salt", salt_bucket(*probes.columns))
    distinct_probes = salted.groupBy(*keys, time_col).agg(
        collect_set("_salt").alias("_salts")
    )
    boundaries = distinct_probes.select(
        *keys, col(time_col).alias("_probed"), "_salts", inline(range_bounds)
    )
    # Range boundaries have a null `_event_at`, so they sort before events with the same timestamp.
    cumulative = with_ordered_scans(
        union_all([event_totals, boundaries]),
        keys,
        ["_at", "_event_at"],
        window_start("_at", HOUR),
        _next_event=next_value("_event_at"),
        **{measure: running_sum(measure) for measure in measures},
    )
    range_aggs = [
        column for name in ranges for column in _range_columns(name, measures)
    ]
    by_probe = cumulative.filter(col("_probed").isNotNull()).groupBy(
        *keys, col("_probed").alias(time_col)
    )
    totals = by_probe.agg(*range_aggs, any_value("_salts").alias("_salt")).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(totals, [*keys, time_col, "_salt"]).drop("_salt")


def scale_factor(value: Column) -> Column:
    """Return a power-of-two divisor that scales a double to at most ten integer digits; 1 for typical values.

    Doubles with the same scale factor sum exactly as decimals. Infinity and NaN are their own scale factors.
    """
    exponent = greatest(32 * floor(log2(F.abs(value)) / 32), lit(-1074))
    factor = when(F.abs(value) < math.inf, F.pow(2, exponent)).otherwise(value)
    return when(value != 0, factor).otherwise(1.0)


def to_scaled_decimal(value: Column) -> Column:
    """Convert a double to a decimal multiple of its `scale_factor`, preserving full precision."""
    return (
        when(F.abs(value) >= math.inf, 1.0)
        .otherwise(value / scale_factor(value))
        .cast("decimal(27, 16)")
    )


def _range_columns(name: str, measures: Sequence[str]) -> list[Column]:
    def boundary_value(column: str, is_end: bool) -> Column:
        return F.max(
            when((col("_range") == name) & (col("_is_end") == is_end), col(column))
        )

    first_event_time = boundary_value("_next_event", is_end=False)
    return [
        *(
            (boundary_value(m, is_end=True) - boundary_value(m, is_end=False)).alias(
                f"{m}_{name}"
            )
            for m in measures
        ),
        when(
            first_event_time < boundary_value("_at", is_end=True), first_event_time
        ).alias(f"first_{name}"),
    ]
