"""Rotate the pseudonymization salt, using the vault to map old pseudonyms to new ones.

Re-keyed rows are written to a sibling table, so they can be validated before readers switch over.
Rows of users who were erased or are not in the vault can't be mapped, and go to a quarantine table.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunelake.functions.events import all_not_null
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.skew import join_lookup
from tunelake.plans.privacy import ERASE, get_requesters
from tunelake.session import run_concurrently
from tunelake.sources.table import Table


class RotationResult(NamedTuple):
    rekeyed: Table
    quarantine: Table
    rekeyed_rows: int
    quarantined_rows: int


def build_pseudonym_mapping(
    vault_df: DataFrame, requests: DataFrame, old_salt: str, new_salt: str
) -> DataFrame:
    """Map the old `user_pseudo_id` to `new_pseudo_id` for each vault user without an erasure request."""
    if old_salt == new_salt:
        raise ValueError("the new salt must differ from the old one")
    eligible_users_df = (
        vault_df.select("user_id")
        .distinct()
        .join(get_requesters(requests, ERASE), "user_id", "left_anti")
    )
    return eligible_users_df.select(
        pseudonymize_user_id(old_salt),
        pseudonymize_user_id(new_salt).alias("new_pseudo_id"),
    )


def rotate_table(
    table: Table, mapping_df: DataFrame, source_df: DataFrame | None = None
) -> RotationResult:
    """Re-key `user_pseudo_id` in a table, or in a `source_df` with the same schema. Guest rows keep a null ID."""
    rekeyed_table = table.beside("rekeyed")
    quarantine_table = table.beside("quarantine")
    is_unmatched = all_not_null("user_pseudo_id") & ~all_not_null("new_pseudo_id")
    joined_df = join_lookup(
        table.read() if source_df is None else source_df, mapping_df, "user_pseudo_id"
    )
    rekeyed_df = joined_df.filter(~is_unmatched).withColumn(
        "user_pseudo_id", col("new_pseudo_id")
    )
    write_tasks = (
        partial(rekeyed_table.rewrite, rekeyed_df.drop("new_pseudo_id")),
        partial(
            quarantine_table.rewrite,
            joined_df.filter(is_unmatched).drop("new_pseudo_id"),
        ),
    )
    return RotationResult(
        rekeyed_table, quarantine_table, *run_concurrently(table.spark, write_tasks)
    )
