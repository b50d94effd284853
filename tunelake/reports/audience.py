"""Audience reports, computed from bronze event tables.

Events are reduced to one row per user and day or week before any window partitioned by user, so
partition size is bounded by the date range even for the most active account.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from tunelake.functions.clock import from_epoch_ms, utc_day, utc_week
from tunelake.functions.events import all_not_null, total
from tunelake.functions.masking import mask_coordinate, mask_zip, pseudonymize_user_id
from tunelake.operators.deliveries import MESSAGE_KEY, get_latest_deliveries
from tunelake.operators.frames import fill_missing_days, union_labelled
from tunelake.operators.ranking import last_row, most_frequent
from tunelake.topics import LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES

ROLLING_DAYS = {"weekly_users": 7, "monthly_users": 28}
MIN_ANONYMITY_SET_SIZE = 5

# Tie-breaker for events with the same timestamp: topics listed later take precedence.
_TOPIC_PRECEDENCE = [
    topic.name for topic in (LOGINS, LISTENS, PAGE_VIEWS, STATUS_CHANGES)
]


def latest_states(bronze: Mapping[str, DataFrame], salt: str) -> DataFrame:
    """Return each user's plan and profile from their single latest event, by event time across all topics."""
    profile_cols = ["ts", "level", "gender", "state"]
    events = {
        name: get_latest_deliveries(df, "user_id", *profile_cols, "zip")
        for name, df in bronze.items()
    }
    order_by = [
        "ts",
        array_position(lit(_TOPIC_PRECEDENCE), col("topic")),
        *MESSAGE_KEY,
    ]
    latest = last_row(
        union_labelled(events).filter(all_not_null("user_id")), ["user_id"], order_by
    )
    return latest.select(pseudonymize_user_id(salt), "topic", *profile_cols, mask_zip())


def rolling_active_users(page_views: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, plus new users, for every day.

    Each active day starts an interval that ends on the user's next active day or when the rolling
    period expires. This needs one start and one end per period instead of exploding each row to 28 days.
    """
    events = get_latest_deliveries(page_views, "user_id").filter(
        all_not_null("user_id")
    )
    user_days = events.select(
        "user_id", utc_day("ingested_at").alias("daily_users")
    ).distinct()
    day = col("daily_users")
    user_window = Window.partitionBy("user_id").orderBy("daily_users")
    end_dates = {
        name: least(lead(day).over(user_window), date_add(day, n))
        for name, n in ROLLING_DAYS.items()
    }
    intervals = user_days.withColumns(
        {**end_dates, "new_users": when(lag(day).over(user_window).isNull(), day)}
    ).drop("user_id")
    daily_counts = (
        intervals.unpivot([], intervals.columns, "counts_for", "day")
        .filter(all_not_null("day"))
        .groupBy("day")
        .agg(
            *(
                count_if(col("counts_for") == name).alias(name)
                for name in intervals.columns
            )
        )
    )
    rolling_counts = fill_missing_days(daily_counts).withColumns(
        {
            **{
                name: F.sum(col("daily_users") - col(name)).over(Window.orderBy("day"))
                for name in ROLLING_DAYS
            },
            "last_day": F.max(when(col("daily_users") > 0, col("day"))).over(
                Window.partitionBy()
            ),
        }
    )
    in_range = rolling_counts.filter(col("day") <= col("last_day")).drop("last_day")
    return in_range.withColumn("stickiness", try_divide("daily_users", "monthly_users"))


def weekly_lifecycle(page_views: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed users per week (growth accounting).

    `active_users` equals the previous week's active users, plus new and returned, minus lapsed.
    """
    events = get_latest_deliveries(page_views, "user_id").filter(
        all_not_null("user_id")
    )
    user_weeks = events.select(
        "user_id", utc_week("ingested_at").alias("week")
    ).distinct()
    week = col("week")
    user_window = Window.partitionBy("user_id").orderBy("week")
    with_adjacent = user_weeks.withColumns(
        {"before": lag(week).over(user_window), "after": lead(week).over(user_window)}
    )
    stage = (
        when(~all_not_null("before"), "new")
        .when(col("before") == week - 7, "retained")
        .otherwise("returned")
    )
    lapsed_stage = when(~col("after").eqNullSafe(week + 7), "lapsed")
    stages = with_adjacent.select(
        explode(create_map(week, stage, week + 7, lapsed_stage)).alias(
            "week_start", "stage"
        )
    )
    stage_names = ("new", "retained", "returned", "lapsed")
    weekly_counts = stages.groupBy("week_start").agg(
        count_if(col("stage") != "lapsed").alias("active_users"),
        *(
            count_if(col("stage") == name).alias(f"{name}_users")
            for name in stage_names
        ),
    )
    # Exclude the week after the data ends, in which every user would appear to have lapsed.
    is_observed = col("week_start") < F.max("week_start").over(Window.partitionBy())
    return (
        weekly_counts.withColumn("is_known", is_observed)
        .filter("is_known")
        .drop("is_known")
    )


def cohort_retention(page_views: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in the sign-up week and each later week."""
    events = get_latest_deliveries(
        page_views,
        "user_id",
        utc_week(from_epoch_ms("registration", 0)).alias("signed_up"),
    )
    user_weeks = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id", utc_week("ingested_at").alias("week"))
        .agg(F.min("signed_up").alias("signed_up"))
    )
    user_window = Window.partitionBy("user_id")
    with_cohort = user_weeks.withColumns(
        {
            "cohort_week": F.min("signed_up").over(user_window),
            "is_first": col("week") == F.min("week").over(user_window),
        }
    )
    cohort_counts = (
        with_cohort.filter(all_not_null("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"), count_if("is_first").alias("first_seen"))
    )
    return (
        cohort_counts.withColumn(
            "cohort_users", F.sum("first_seen").over(Window.partitionBy("cohort_week"))
        )
        .filter(col("week_no") >= 0)
        .withColumn("retention", col("active_users") / col("cohort_users"))
        .drop("first_seen")
    )


def listening_profiles(listens: DataFrame, salt: str) -> DataFrame:
    """Summarise each listener's play volume, distinct songs, top artist and longest daily streak."""
    events = get_latest_deliveries(
        listens, "user_id", "artist", "song", "duration"
    ).filter(all_not_null("user_id"))
    per_artist = events.groupBy("user_id", "artist").agg(
        count("*").alias("plays"),
        F.sum("duration").alias("duration"),
        count_distinct("song").alias("songs"),
    )
    play_stats = per_artist.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        total("duration").alias("listen_duration"),
        total(when(all_not_null("artist"), col("songs"))).alias("songs"),
        most_frequent("artist", "plays").alias("top_artist"),
        F.max(when(all_not_null("artist"), col("plays")).otherwise(0)).alias(
            "top_artist_plays"
        ),
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    user_days = events.select("user_id", utc_day("ingested_at").alias("day")).distinct()
    streak_key = date_sub(
        "day", row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    streaks = (
        user_days.withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .agg(count("*").alias("days"))
    )
    streak_stats = streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.max("days").cast("int").alias("longest_streak"),
    )
    metric_cols = ["plays", "listen_duration", "songs", "active_days", "longest_streak"]
    return play_stats.join(streak_stats, "user_id").select(
        pseudonymize_user_id(salt), *metric_cols, "top_artist", "top_artist_plays"
    )


def anonymity_audit(
    page_views: DataFrame, min_crowd: int = MIN_ANONYMITY_SET_SIZE
) -> DataFrame:
    """Check k-anonymity by counting users per masked location and gender.

    Groups with fewer than `min_crowd` users are flagged as at risk of re-identification.
    """
    quasi_identifiers = [
        mask_zip(),
        mask_coordinate("lon"),
        mask_coordinate("lat"),
        "gender",
    ]
    return (
        get_latest_deliveries(page_views, "user_id", *quasi_identifiers)
        .filter(all_not_null("user_id"))
        .groupBy("zip", "lon", "lat", "gender")
        .agg(count_distinct("user_id").alias("users"), count("*").alias("event_count"))
        .withColumn("at_risk", col("users") < min_crowd)
    )
