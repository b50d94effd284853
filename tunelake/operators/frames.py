"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode_outer,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str = "topic") -> DataFrame:
    """Union DataFrames like `union_all`, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
    )


def fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Fill date gaps between the first and last `day`, with 0 in every other column.

    The input has one row per day, so the single-partition window is bounded by the date range.
    Rows with a null `day` pass through unchanged.
    """
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    filled = daily_df.withColumn("_until", gap_end).withColumn(
        "_day", explode_outer(sequence("day", "_until"))
    )
    is_original = col("_day").eqNullSafe(col("day"))
    counts = [
        when(is_original, col(name)).otherwise(0).alias(name)
        for name in daily_df.columns
        if name != "day"
    ]
    return filled.select(col("_day").alias("day"), *counts)
