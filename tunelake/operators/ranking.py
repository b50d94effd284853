"""First, last and top-k rows per group. All operators reduce map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when


def first_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ascending `order`, with nulls sorted first."""
    return _one_row(min_by, rows, keys, order)


def last_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in ascending `order`, with nulls sorted first."""
    return _one_row(max_by, rows, keys, order)


def _one_row(
    pick: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    value_cols = [column for column in rows.columns if column not in keys]
    selected = rows.groupBy(*keys).agg(
        pick(struct(*value_cols), struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*")


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the first `k` rows per key, numbered from 1 in the column named by `rank`.

    Spark plans a rank filter as a partial window group limit, so at most `k` rows per key and map
    task are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= k)


def most_frequent(value_col: str, count: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count), value_col))
    )
