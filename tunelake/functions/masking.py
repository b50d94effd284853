"""PII masking and pseudonymization for tables downstream of bronze."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, substring

# Direct identifiers and precise locations. Outside bronze, only the vault stores their raw values.
PII_COLUMNS = ("user_id", "first_name", "last_name", "zip", "lon", "lat")


def pseudonymize_user_id(salt: str, id_column: str = "user_id") -> Column:
    """Return `user_pseudo_id`, the hex SHA-256 of the decimal ID followed by the salt. Preserves nulls."""
    if not salt:
        raise ValueError("an empty salt would let anyone reverse the pseudonyms")
    return sha2(concat(col(id_column).cast("string"), lit(salt)), 256).alias(
        "user_pseudo_id"
    )


def mask_zip() -> Column:
    """Truncate `zip` to its first three characters and append `**`. Preserves nulls."""
    return concat(substring("zip", 1, 3), lit("**")).alias("zip")


def mask_coordinate(column: str) -> Column:
    """Round degrees to one decimal place (about 11 km), with ties rounded away from zero."""
    return F.round(column, 1).alias(column)
