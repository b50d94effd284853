"""Browser session reports. Inputs are bronze tables, and events are ordered by event time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from tunelake.functions.clock import HOUR_MS, epoch_hour
from tunelake.functions.events import is_error, is_play, all_not_null
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.functions.places import has_valid_coordinates, haversine_km
from tunelake.operators.deliveries import (
    EVENT_ORDER,
    MESSAGE_KEY,
    get_latest_deliveries,
)
from tunelake.operators.frames import union_all
from tunelake.operators.graphs import (
    connected_components,
    compute_hitting_probabilities,
)
from tunelake.operators.skew import with_group_aggregate
from tunelake.operators.timeline import (
    Scan,
    with_ordered_scans,
    quantile_slices,
    next_row,
    next_value,
    previous_row,
    previous_value,
    running_sum,
)
from tunelake.session import materialize

SESSION_START = "(start)"
SESSION_END = "(end)"

# IP geolocation errors are typically below this distance. The speed threshold is that of an airliner.
MIN_JUMP_KM = 300
MAX_KM_PER_HOUR = 1000


def session_events(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated events that have a session ID and timestamp, including their ordering columns."""
    events = get_latest_deliveries(
        deliveries, "session_id", "ts", "item_in_session", *columns
    )
    return events.filter(all_not_null("session_id", "ts"))


def with_session_scans(
    events: DataFrame, deliveries: DataFrame, **scans: Scan
) -> DataFrame:
    """Apply ordered scans per session. Slice boundaries come from `deliveries`, which is cheaper to sample."""
    slices = quantile_slices(deliveries, ["session_id"], EVENT_ORDER)
    return with_ordered_scans(events, ["session_id"], EVENT_ORDER, slices, **scans)


def session_summary(page_views: DataFrame, salt: str) -> DataFrame:
    """Summarize each session: time range, entry and exit pages, song and error counts, and first user."""
    events = session_events(page_views, "user_id", "page", "status")
    ordered_page = struct(*EVENT_ORDER, "page")
    per_user = events.groupBy("session_id", "user_id").agg(
        F.min(ordered_page).alias("first"),
        F.max(ordered_page).alias("last"),
        count("*").alias("page_views"),
        count_if(is_play()).alias("songs"),
        count_if(is_error()).alias("errors"),
    )
    sessions = per_user.groupBy("session_id").agg(
        min_by("user_id", when(all_not_null("user_id"), col("first"))).alias("user_id"),
        F.min("first.ts").alias("first_ts"),
        F.max("last.ts").alias("last_ts"),
        F.min("first")["page"].alias("entry_page"),
        F.max("last")["page"].alias("exit_page"),
        *(F.sum(metric).alias(metric) for metric in ("page_views", "songs", "errors")),
        count("user_id").alias("users"),
    )
    return sessions.select(
        "session_id", pseudonymize_user_id(salt), *sessions.columns[2:]
    )


def page_transitions(page_views: DataFrame) -> DataFrame:
    """Count page-to-page transitions, including session starts and ends."""
    events = session_events(page_views, "page").filter(all_not_null("page"))
    with_neighbors = with_session_scans(
        events, page_views, before=previous_row("page"), after=next_row("page")
    )
    outgoing = struct(
        col("page").alias("from_page"),
        coalesce("after.page", lit(SESSION_END)).alias("to_page"),
    )
    entry = struct(lit(SESSION_START).alias("from_page"), col("page").alias("to_page"))
    transitions = when(all_not_null("before"), array(outgoing)).otherwise(
        array(entry, outgoing)
    )
    counts = (
        with_neighbors.select("session_id", inline(transitions))
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), count_distinct("session_id").alias("sessions"))
    )
    # Window partitions stay small: one row per destination page.
    return counts.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
    )


def page_upgrade_chance(
    page_views: DataFrame, goal: str = "Submit Upgrade"
) -> DataFrame:
    """Compute the probability of reaching `goal` from each page, modeling sessions as a Markov chain."""
    events = session_events(page_views, "page").filter(all_not_null("page"))
    with_next_page = with_session_scans(events, page_views, after=next_row("page"))
    transitions = with_next_page.select("page", "after.page").toDF("source", "target")
    edges = materialize(
        transitions.groupBy("source", "target").agg(count("*").alias("weight")),
        "page-moves",
    )
    pages = (
        edges.groupBy("source")
        .agg(F.sum("weight"))
        .join(compute_hitting_probabilities(edges, goal), "source")
    )
    return pages.toDF("page", "views", "upgrade_chance")


def guest_attribution(page_views: DataFrame, salt: str) -> DataFrame:
    """Attribute each anonymous page view to the session's next user, falling back to the previous one."""
    events = with_session_scans(
        session_events(page_views, "user_id", "page"),
        page_views,
        next_user=next_value("user_id"),
        previous_user=previous_value("user_id"),
    )
    guests = events.filter(~all_not_null("user_id")).withColumn(
        "user_id", coalesce("next_user", "previous_user")
    )
    method = (
        when(all_not_null("next_user"), "next")
        .when(all_not_null("previous_user"), "previous")
        .otherwise("none")
    )
    return guests.select(
        *MESSAGE_KEY,
        "session_id",
        "page",
        pseudonymize_user_id(salt),
        method.alias("method"),
    )


def account_sharing(listens: DataFrame, salt: str) -> DataFrame:
    """Find accounts with concurrent listening sessions.

    Each interval spans a user's first to last listen in a session. A sweep line over the interval
    endpoints detects overlaps without pairwise comparisons.
    """
    intervals = (
        get_latest_deliveries(listens, "user_id", "session_id", "ts")
        .filter(all_not_null("user_id", "session_id", "ts"))
        .groupBy("user_id", "session_id")
        .agg(array(F.min("ts"), F.max("ts")).alias("span"))
    )
    endpoints = (
        intervals.select("user_id", posexplode("span").alias("end", "ts"))
        .groupBy("user_id", "ts")
        .agg(
            count_if(col("end") == 0).alias("starts"),
            count_if(col("end") == 1).alias("ends"),
        )
    )
    starts, ends = col("starts"), col("ends")
    running_counts = with_ordered_scans(
        endpoints,
        ["user_id"],
        ["ts"],
        epoch_hour("ts"),
        still_open=running_sum(starts - ends),
        before=previous_row("starts", "ends"),
    )
    active = col("still_open") + ends
    # An interval has no overlap if it is the only one active at its end, and it either started at that
    # timestamp or its start was the only endpoint at the previous timestamp.
    isolated_start = (starts == 1) | (
        (col("before.starts") == 1) & (col("before.ends") == 0)
    )
    users = running_counts.groupBy("user_id").agg(
        F.sum(starts).alias("sessions"),
        (F.sum(starts) - count_if((active == 1) & (ends == 1) & isolated_start)).alias(
            "overlapping_sessions"
        ),
        F.max(active).alias("peak_sessions"),
        min_by("ts", struct(-active, "ts")).alias("first_peak_ts"),
    )
    return users.filter(col("peak_sessions") > 1).select(
        pseudonymize_user_id(salt), *users.columns[1:]
    )


def impossible_travel(
    page_views: DataFrame,
    salt: str,
    min_km: float = MIN_JUMP_KM,
    max_speed: float = MAX_KM_PER_HOUR,
) -> DataFrame:
    """Flag potentially shared or compromised accounts by impossible travel between consecutive requests.

    A jump covers at least `min_km` at a speed above `max_speed` km/h. The output contains no locations.
    """
    events = get_latest_deliveries(
        page_views, "user_id", "ts", "item_in_session", "lon", "lat"
    )
    geolocated = events.filter(all_not_null("user_id", "ts") & has_valid_coordinates())
    slices = quantile_slices(page_views, ["user_id"], EVENT_ORDER)
    pairs = with_ordered_scans(
        geolocated,
        ["user_id"],
        EVENT_ORDER,
        slices,
        before=previous_row("ts", "lon", "lat"),
    )
    hours = (col("ts").cast("double") - col("before.ts")) / HOUR_MS
    km = col("km")
    return (
        pairs.withColumn("km", haversine_km(col("before")))
        .filter((km >= min_km) & (km > max_speed * hours))
        .groupBy("user_id")
        .agg(
            pseudonymize_user_id(salt),
            count("*").alias("jumps"),
            F.min("ts").alias("first_jump_ts"),
            F.round(F.max(km)).cast("int").alias("longest_km"),
        )
        .drop("user_id")
    )


def linked_accounts(bronze_tables: Iterable[DataFrame], salt: str) -> DataFrame:
    """Group accounts into households: connected components of accounts that share sessions.

    Each account is linked to the minimum pseudonymized ID in its session, which connects the session's
    accounts with only one edge each.
    """
    events = union_all(
        get_latest_deliveries(df, "user_id", "session_id") for df in bronze_tables
    )
    user_sessions = (
        events.filter(all_not_null("user_id"))
        .select("user_id", "session_id")
        .distinct()
    )
    visits = materialize(
        user_sessions.select(pseudonymize_user_id(salt).alias("node"), "session_id"),
        "visits",
    )
    edges = with_group_aggregate(
        visits.filter(all_not_null("session_id")),
        ["session_id"],
        ["node"],
        "target",
        F.min,
        "node",
    )
    components = connected_components(edges.withColumnRenamed("node", "source"))

    users = visits.select("node").distinct().join(components, "node", "left")
    grouped = users.select(
        col("node").alias("user_pseudo_id"),
        coalesce("component", "node").alias("group_id"),
    )
    with_group_size = with_group_aggregate(
        grouped, ["group_id"], ["user_pseudo_id"], "group_size", F.sum, lit(1)
    )
    return with_group_size.select("user_pseudo_id", "group_id", "group_size")
