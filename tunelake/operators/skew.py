"""Joins for skewed data, where one hot key may account for much of the large side.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and nothing downstream requires their partitioning. These operators don't rely on it. Salts are
deterministic, so a retried task assigns the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Broadcast threshold for narrow tables of a few keys and hashes: about 100 to 200 MB in memory.
MAX_BROADCAST_ROWS = 1_000_000

NUM_SALT_BUCKETS = 1024
_MAX_HOT_KEYS = 1000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join with a narrow lookup table that has one row per key.

    The lookup table is counted, and broadcast if it is small. Otherwise the hot keys and null keys of
    `df` are salted, so that no key sends more than 0.1% of the rows to one task.
    """
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), key, "left")
    hot_keys = df.groupBy(key).count().orderBy(desc("count")).take(_MAX_HOT_KEYS)
    num_salts = when(
        col(key).isin([row[key] for row in hot_keys]) | col(key).isNull(),
        NUM_SALT_BUCKETS,
    ).otherwise(1)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
) -> DataFrame:
    """Add `agg_func(value)` over each row's group, like a window aggregate. Keys must be non-null.

    Aggregation runs in two stages, so `agg_func` must also merge its partial results, as `sum`, `min` and
    `max` do. A group's result is replicated only for the salts it contains, which keeps small groups cheap.
    """
    salted = df.withColumn("_salt", salt_bucket(*salt_cols))
    salted_key = [*keys, "_salt"]
    partial_aggs = salted.groupBy(*salted_key).agg(agg_func(value).alias(output_col))
    final_aggs = partial_aggs.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*keys))
    )
    return salted.join(final_aggs, salted_key).drop("_salt")


def salt_bucket(*columns: Column | str) -> Column:
    """Hash the columns into one of `NUM_SALT_BUCKETS` buckets, to distribute a hot key's rows in a join."""
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS)).cast("int")


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to a fixed partition count before a fan-out, since Spark otherwise sizes tasks by their input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
