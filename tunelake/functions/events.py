"""Shared column expressions that define plays, errors, subscription plans and songs in the event tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    hll_sketch_agg,
    lit,
    lower,
    md5,
    nullif,
    reflect,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
    xxhash64,
)

# Matches `Client/12.3 (System; device)`, capturing client, major version and device.
_USER_AGENT = r"^([A-Za-z]+)/([0-9]+)\.[0-9]+ \([^;()]*; ([A-Za-z]+)\)"
_USER_AGENT_PARTS = ("client", "major_version", "device")


def is_play() -> Column:
    """Check whether the page view is a song play."""
    return col("page") == "NextSong"


def is_error() -> Column:
    """Check whether the request returned an HTTP error status."""
    return col("status") >= 400


def is_on_plan(level: str) -> Column:
    """Check whether `level` exactly matches the given subscription plan."""
    return col("level") == level


def normalize_level() -> Column:
    """Trim and lowercase `level`, since some clients send padded or capitalized values."""
    return lower(trim("level")).alias("level")


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def song_id() -> Column:
    """Return the song key: the hex MD5 of `artist||song`, or null if either column is null."""
    return md5(concat("artist", lit("||"), "song")).alias("song_id")


def has_valid_duration() -> Column:
    """Check whether `duration` is between one second and one day. Other values are tagging errors."""
    return col("duration").between(1, 86_400)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def distinct_sketch(column: str, precision: int = 12) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch of at most 2**precision bytes.

    The standard error is about 1 / sqrt(2**precision).
    """
    return hll_sketch_agg(sketch_input(column), precision)


def sketch_input(column: str) -> Column:
    """Hash non-null values, because sketches support few input types and ignore empty strings."""
    return when(col(column).isNotNull(), xxhash64(column))


def normalize_text(column: str) -> Column:
    """Normalize text to Unicode NFC, lowercase and trim it, and collapse repeated spaces."""
    # Spark SQL has no Unicode normalization function, but Spark bundles ICU.
    nfc_text = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), column, lit(False)
    )
    return regexp_replace(trim(lower(nfc_text)), " +", " ")


def parse_user_agent() -> list[Column]:
    """Extract `client`, `major_version` and `device` from `user_agent`, defaulting to 'unknown'."""
    user_agent = replace("user_agent", lit('"'), lit(""))
    return [
        coalesce(
            nullif(regexp_extract(user_agent, _USER_AGENT, group), lit("")),
            lit("unknown"),
        ).alias(name)
        for group, name in enumerate(_USER_AGENT_PARTS, start=1)
    ]
