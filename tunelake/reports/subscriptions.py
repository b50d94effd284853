"""Reports on subscription plans and plan changes. Event inputs are bronze tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lag,
    last,
    lit,
    max_by,
    nullifzero,
    product,
    struct,
    unix_micros,
    when,
)

from tunelake.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MICROSECOND,
    WEEK,
    epoch_hour,
    timestamp_literal,
    shift_timestamp,
    utc_day,
    window_start,
)
from tunelake.functions.events import (
    is_play,
    is_on_plan,
    all_not_null,
    normalize_level,
    total,
)
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.deliveries import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    MESSAGE_KEY,
    get_latest_deliveries,
)
from tunelake.operators.frames import fill_missing_days, union_all
from tunelake.operators.ranges import to_scaled_decimal, with_range_totals, scale_factor
from tunelake.operators.skew import join_lookup
from tunelake.operators.timeline import with_ordered_scans, next_value, previous_value


def level_history(
    dim_user: DataFrame, status_changes: DataFrame, salt: str
) -> DataFrame:
    """Build each user's subscription level history from dimension versions and status changes."""
    changes = get_latest_deliveries(status_changes, "user_id", "level").filter(
        all_not_null("user_id")
    )
    return union_all(
        [
            dim_user.select("user_pseudo_id", "level", "start_date"),
            changes.select(
                pseudonymize_user_id(salt),
                "level",
                col("ingested_at").alias("start_date"),
                *MESSAGE_KEY,
            ),
        ]
    )


def activity_by_level(user_activity: DataFrame, levels: DataFrame) -> DataFrame:
    """Aggregate the user activity fact by day and by the user's level at the start of each window.

    This is an as-of join with the output of `level_history`, implemented as a union and a forward fill
    per user. Only a user's latest version before each window is used, so even the busiest account has
    at most two rows per five minutes.
    """
    user_key = "user_pseudo_id"
    first_window = window_start(
        shift_timestamp("start_date", FIVE_MINUTES - MICROSECOND)
    ).alias("window_start")
    latest_level = max_by(
        coalesce("level", lit("unknown")), struct("start_date", *MESSAGE_KEY)
    )
    versions = levels.groupBy(user_key, first_window).agg(
        latest_level.alias("new_level")
    )
    user_window = Window.partitionBy(user_key).orderBy(
        "window_start", asc_nulls_last("new_level")
    )
    as_of_level = last("new_level", ignorenulls=True).over(
        user_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([versions, user_activity])
        .withColumn("level", as_of_level)
        .filter(~all_not_null("new_level"))
        .groupBy(
            utc_day("window_start").alias("day"),
            coalesce("level", lit("unknown")).alias("level"),
        )
        .agg(
            count_distinct("user_pseudo_id").alias("users"),
            F.sum("listen_duration").alias("listen_duration"),
            F.sum("page_views").alias("page_views"),
        )
    )


def subscriber_base(
    status_changes: DataFrame, dim_user: DataFrame, salt: str
) -> DataFrame:
    """Count daily upgrades, downgrades, cancellations and end-of-day paid users.

    Before a user's first change, their paid status comes from their latest dimension version.
    """
    change_types = ("upgrades", "downgrades", "cancellations")
    events = _plan_changes(status_changes)
    user_days = events.groupBy(
        pseudonymize_user_id(salt), utc_day("ingested_at").alias("day")
    ).agg(
        max_by(col("kind") == "upgrades", struct(*ARRIVAL_ORDER))
        .cast("int")
        .alias("pays"),
        *(count_if(col("kind") == name).alias(name) for name in change_types),
    )
    # The initial state has a null day, so it sorts first. Each user has at most one row per day.
    initial_state = dim_user.groupBy("user_pseudo_id").agg(
        max_by(col("level").eqNullSafe("paid"), "start_date").cast("int").alias("pays")
    )
    previously_paid = lag("pays", default=0).over(
        Window.partitionBy("user_pseudo_id").orderBy("day")
    )
    daily = (
        union_all([user_days, initial_state])
        .withColumn("change", col("pays") - previously_paid)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in (*change_types, "change")))
    )
    paid_users = F.sum("change").over(Window.orderBy("day")).alias("paid_users")
    return (
        fill_missing_days(daily)
        .select("day", *change_types, paid_users)
        .filter(all_not_null("day"))
    )


def paid_survival(status_changes: DataFrame, now: datetime) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of paid subscriptions, by duration in whole days.

    A paid period runs from an upgrade to the user's next downgrade or cancellation. Periods still
    active at `now` are right-censored: they count as at risk for their duration so far, never as ended.
    """
    is_upgrade = col("kind") == "upgrades"
    changes = _plan_changes(status_changes).filter(
        col("ingested_at") <= timestamp_literal(now)
    )
    with_next_exit = with_ordered_scans(
        changes.withColumn("exit", when(~is_upgrade, struct(*ARRIVAL_ORDER))),
        ["user_id"],
        ARRIVAL_ORDER,
        window_start("ingested_at", HOUR),
        exit=next_value("exit"),
    )
    # Upgrades with the same exit event belong to one paid period.
    paid_periods = (
        with_next_exit.filter(is_upgrade)
        .groupBy("user_id", "exit")
        .agg(F.min("ingested_at").alias("began"))
    )
    duration_micros = unix_micros(
        coalesce("exit.ingested_at", timestamp_literal(now))
    ) - unix_micros("began")
    counts = paid_periods.groupBy(
        floor(duration_micros / (DAY // MICROSECOND)).cast("int").alias("days")
    ).agg(
        count("exit").alias("ended"),
        count_if(~all_not_null("exit")).alias("still_running"),
    )
    # These unpartitioned windows stay small: there is only one row per duration in days.
    at_risk = F.sum(col("ended") + col("still_running")).over(
        Window.orderBy(desc("days"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(Window.orderBy("days"))
    return counts.select(
        "days", at_risk.alias("at_risk"), "ended", "still_running"
    ).withColumn("survival", survival)


def _plan_changes(status_changes: DataFrame) -> DataFrame:
    """Classify deduplicated status changes by `kind`, dropping anonymous and unclassified rows."""
    change_type = (
        when(col("auth") == "Cancelled", "cancellations")
        .when(normalize_level() == "paid", "upgrades")
        .when(normalize_level() == "free", "downgrades")
    )
    return get_latest_deliveries(
        status_changes, "user_id", change_type.alias("kind")
    ).filter(all_not_null("user_id", "kind"))


def upgrade_funnel(page_views: DataFrame) -> DataFrame:
    """Compute the conversion funnel by entry day: free play, upgrade page, purchase, paid play.

    A user completes a step if any of their events for it follows the earlier steps. Only the first free
    play and the last paid play therefore matter, and each purchase needs only the preceding offer.
    """
    step = col("step")
    with_prior_steps = with_ordered_scans(
        _funnel_events(page_views),
        ["user_id"],
        ["at"],
        epoch_hour("at.ts"),
        entry=previous_value("free_song"),
        last_offer=previous_value("offer"),
    )
    is_upgrade = (step == "purchase") & (col("last_offer") > col("entry"))
    users = with_prior_steps.groupBy("user_id").agg(
        utc_day(F.max("free_song.ingested_at")).alias("entry_day"),
        bool_or(all_not_null("offer", "entry")).alias("saw_upgrade"),
        bool_or(is_upgrade).alias("upgraded"),
        (F.max("paid_song") > F.min(when(is_upgrade, col("at")))).alias(
            "listened_paid"
        ),
    )
    return (
        users.filter(all_not_null("entry_day"))
        .groupBy("entry_day")
        .agg(
            count("*").alias("listened_free"),
            *(
                count_if(name).alias(name)
                for name in ("saw_upgrade", "upgraded", "listened_paid")
            ),
            (count_if("upgraded") / count("*")).alias("conversion"),
        )
    )


def _funnel_events(page_views: DataFrame) -> DataFrame:
    """Extract funnel events, with the sort key in `at` and, except for purchases, a column named for the `step`."""
    step_name = (
        when(is_play() & is_on_plan("free"), "free_song")
        .when(col("page") == "Upgrade", "offer")
        .when(col("page") == "Submit Upgrade", "purchase")
        .when(is_play() & is_on_plan("paid"), "paid_song")
    )
    sort_key = struct(*EVENT_ORDER, "ingested_at")
    step = col("step")
    return (
        get_latest_deliveries(
            page_views, "user_id", "ts", "item_in_session", step_name.alias("step")
        )
        .filter(all_not_null("user_id", "ts", "step"))
        .groupBy(
            "user_id",
            "step",
            when(step.isin("offer", "purchase"), sort_key).alias("kept_apart"),
        )
        .agg(
            when(step == "free_song", F.min(sort_key))
            .otherwise(F.max(sort_key))
            .alias("at")
        )
        .drop("kept_apart")
        .withColumns(
            {
                name: when(step == name, col("at"))
                for name in ("free_song", "offer", "paid_song")
            }
        )
    )


def listening_around_changes(
    status_changes: DataFrame,
    listens: DataFrame,
    salt: str,
    window_size: timedelta = WEEK,
) -> DataFrame:
    """Compute the user's play count and listening time within `window_size` before and after each status change.

    Durations are summed separately by magnitude, so an extreme outlier counts in full in its own
    windows without reducing the precision of other totals.
    """
    duration = col("duration")
    unit = col("unit")
    sides = ("before", "after")
    changes = get_latest_deliveries(status_changes, "user_id", "auth", "level").filter(
        all_not_null("user_id")
    )
    changed_users = status_changes.select(
        "user_id", lit(True).alias("changed")
    ).distinct()
    events = join_lookup(
        get_latest_deliveries(listens, "user_id", "duration"), changed_users, "user_id"
    ).filter("changed")
    plays = events.withColumns(
        {
            "plays": lit(1),
            "unit": scale_factor(duration),
            "amount": to_scaled_decimal(duration),
        }
    )

    outliers = listens.select("user_id", scale_factor(duration).alias("unit")).filter(
        unit != 1
    )
    outlier_units = outliers.groupBy("user_id").agg(collect_set(unit).alias("unit"))
    exploded_units = explode(array_append(coalesce(unit, array()), 1.0))
    probes = join_lookup(changes, outlier_units, "user_id").withColumn(
        "unit", exploded_units
    )
    ranges = dict(
        zip(sides, [(-window_size, timedelta(0)), (timedelta(0), window_size)])
    )
    return (
        with_range_totals(
            probes,
            plays,
            ["user_id", "unit"],
            "ingested_at",
            ["plays", "amount"],
            ranges,
        )
        .groupBy(
            *MESSAGE_KEY,
            pseudonymize_user_id(salt),
            col("ingested_at").alias("changed_at"),
            "auth",
            "level",
        )
        .agg(
            *(F.sum(f"plays_{side}").alias(f"plays_{side}") for side in sides),
            *(
                total(nullifzero(f"amount_{side}") * unit).alias(f"duration_{side}")
                for side in sides
            ),
        )
    )
