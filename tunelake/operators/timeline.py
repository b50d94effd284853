"""Skew-resistant ordered window calculations that distribute each key across tasks.

A standard window partitioned by user or session sorts all rows of a key in one task, and a shared
account or a bot can make up a large part of a table. `with_ordered_scans` splits each key into
slices along its sort order, such as hours, and runs in three steps:

1. Apply a window within each slice, partitioned by key and slice.
2. Aggregate each slice to one summary row, and apply a window over those few rows per key.
3. Join the carry-over values from the other slices back to each slice.

The result is identical to that of the standard window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

_MIN_SLICES = 64
_SAMPLES_PER_SLICE = 16
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class _WindowFrames(NamedTuple):
    """Window frames relative to the current row. `later` uses a reversed sort to keep evaluation linear."""

    ordered: WindowSpec
    earlier: WindowSpec
    later: WindowSpec


def _build_window_frames(keys: Sequence[str], order: Sequence[str]) -> _WindowFrames:
    ascending = Window.partitionBy(*keys).orderBy(*order)
    descending = Window.partitionBy(*keys).orderBy(*map(desc, order))
    preceding = (Window.unboundedPreceding, -1)
    return _WindowFrames(
        ascending, ascending.rowsBetween(*preceding), descending.rowsBetween(*preceding)
    )


class Scan(NamedTuple):
    """An ordered window calculation, split into the stages that `with_ordered_scans` runs."""

    within_slice: Callable[[_WindowFrames], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, _WindowFrames], Column]
    combine: Callable[[Column, Column], Column]


def with_ordered_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed for each key in ascending `order`, nulls first.

    `slice_expr` must be non-decreasing in that order. Both it and the keys must be non-null.
    """
    slice_key = [*keys, "_slice"]
    sliced = df.withColumn("_slice", slice_expr).repartition(*slice_key)
    slice_frames = _build_window_frames(slice_key, order)
    key_frames = _build_window_frames(keys, ["_slice"])

    summaries = sliced.groupBy(*slice_key).agg(
        *(
            scan.slice_summary(struct(*order)).alias(name)
            for name, scan in scans.items()
        )
    )
    carry_over = summaries.select(
        *slice_key,
        *(
            scan.across_slices(col(name), key_frames).alias(f"_inherited_{name}")
            for name, scan in scans.items()
        ),
    )
    local = sliced.withColumns(
        {
            f"_local_{name}": scan.within_slice(slice_frames)
            for name, scan in scans.items()
        }
    )
    # An outer join would add a null filter to only one side, preventing shuffle exchange reuse.
    return local.join(carry_over, slice_key).select(
        *(column for column in df.columns if column not in scans),
        *(
            scan.combine(col(f"_local_{name}"), col(f"_inherited_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def quantile_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a slice expression that splits a hot key even if its rows tie on all but the last sort column.

    Boundaries are quantiles of a sample of `df`, which only needs a distribution similar to the data being
    sliced. There are a few slices per shuffle partition, and only their boundaries are collected to the
    driver. Most keys stay in one slice.
    """
    num_slices = max(
        _MIN_SLICES, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    key_hash = xxhash64(*keys)
    sort_key = struct(key_hash.alias("_key"), *order)
    sample = df.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / max(df.count(), 1)), seed=0
    )
    quantiles = F.filter(
        sort_array(collect_list(sort_key)),
        lambda _, index: index % _SAMPLES_PER_SLICE == 0,
    )
    boundaries_df = sample.agg(quantiles.alias("borders"))
    (boundaries_json,) = boundaries_df.select(to_json("borders", _EXACT_TIMES)).first()
    boundaries = sort_array(
        from_json(lit(boundaries_json), boundaries_df.schema[0].dataType, _EXACT_TIMES)
    )

    def binary_search_step(low: Column, step: Column) -> Column:
        return when(get(boundaries, low + step - 1) < sort_key, low + step).otherwise(
            low
        )

    step_sizes = lit([1 << power for power in range(num_slices.bit_length(), -1, -1)])
    is_split_key = key_hash.isin(
        sorted({boundary["_key"] for boundary in json.loads(boundaries_json)})
    )
    return coalesce(
        when(is_split_key, aggregate(step_sizes, lit(0), binary_search_step)), lit(0)
    )


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the cumulative sum up to and including the current row. Nulls count as 0."""
    return Scan(
        lambda frames: F.sum(value).over(
            frames.ordered.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda _: F.sum(value),
        lambda summary, frames: F.sum(summary).over(frames.earlier),
        lambda local, carry_over: coalesce(local, lit(0))
        + coalesce(carry_over, lit(0)),
    )


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum value over all preceding rows."""
    return Scan(
        lambda frames: F.max(value).over(frames.earlier),
        lambda _: F.max(value),
        lambda summary, frames: F.max(summary).over(frames.earlier),
        greatest,
    )


def previous_row(*columns: str) -> Scan:
    """Build a scan for the previous row's columns as a struct (lag); null for a key's first row."""
    row = struct(*columns)
    return Scan(
        lambda frames: lag(row).over(frames.ordered),
        lambda sort_key: max_by(row, sort_key),
        lambda summary, frames: lag(summary).over(frames.ordered),
        coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Build a scan for the next row's columns as a struct (lead); null for a key's last row."""
    row = struct(*columns)
    return Scan(
        lambda frames: lead(row).over(frames.ordered),
        lambda sort_key: min_by(row, sort_key),
        lambda summary, frames: lead(summary).over(frames.ordered),
        coalesce,
    )


def previous_value(column: str) -> Scan:
    """Build a scan for the last non-null value in the preceding rows. Over a union, this is an as-of join."""
    return Scan(
        lambda frames: last(column, ignorenulls=True).over(frames.earlier),
        lambda sort_key: max_by(column, when(col(column).isNotNull(), sort_key)),
        lambda summary, frames: last(summary, ignorenulls=True).over(frames.earlier),
        coalesce,
    )


def next_value(column: str) -> Scan:
    """Build a scan for the first non-null value in the following rows."""
    return Scan(
        lambda frames: last(column, ignorenulls=True).over(frames.later),
        lambda sort_key: min_by(column, when(col(column).isNotNull(), sort_key)),
        lambda summary, frames: last(summary, ignorenulls=True).over(frames.later),
        coalesce,
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], count_col: str, tiebreak_col: str, rank_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by `count_col` descending, then by the string `tiebreak_col`.

    Most rows tie on the lowest counts, so slices are also split by the first character of the tiebreaker.
    """
    ranked = with_ordered_scans(
        df.withColumn("_fewer", -col(count_col)),
        keys,
        ["_fewer", tiebreak_col],
        struct("_fewer", substring(tiebreak_col, 1, 1)),
        **{rank_col: running_sum(lit(1))},
    )
    return ranked.drop("_fewer")
