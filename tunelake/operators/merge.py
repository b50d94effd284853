"""Strategies for merging updates into stored rows. All key comparisons are null-safe."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tunelake.operators.frames import union_all


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with a matching key in `right_df`."""
    return _filter_by_key(left_df, right_df, keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with no matching key in `right_df`."""
    return _filter_by_key(left_df, right_df, keys, "left_anti")


def _filter_by_key(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    join_condition = reduce(
        operator.and_, (col(key).eqNullSafe(col(f"_other_{key}")) for key in keys)
    )
    return left_df.join(right_keys, join_condition, how)


def replace_matching(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `stored` by key, keeping unmatched stored rows."""
    return union_all([anti_join(stored, updates, keys), updates])


def merge_additive_measures(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of `updates` to the stored totals. Not idempotent: a replay double-counts."""
    measures = [column for column in updates.columns if column not in keys]
    return (
        union_all([stored, updates])
        .groupBy(*keys)
        .agg(*(F.sum(m).alias(m) for m in measures))
    )


def add_measures_once(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str], stamp: str
) -> DataFrame:
    """Merge like `merge_additive_measures`, but idempotently.

    Updates must have one row per key and load, and `stamp` must increase with each load. A stored row
    keeps its maximum applied stamp as a high-water mark, and updates at or below it are ignored.
    """
    measures = [column for column in updates.columns if column not in (*keys, stamp)]
    combined = union_all([stored.withColumn("_is_stored", lit(True)), updates])
    high_water_mark = F.max(when(col("_is_stored"), col(stamp))).over(
        Window.partitionBy(*keys)
    )
    return (
        combined.withColumn(
            "_counts", coalesce("_is_stored", col(stamp) > high_water_mark, lit(True))
        )
        .filter("_counts")
        .groupBy(*keys)
        .agg(*(F.sum(m).alias(m) for m in measures), F.max(stamp).alias(stamp))
    )
