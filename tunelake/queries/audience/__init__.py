"""User, session and subscription reports over an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.plans import measures, sketches
from tunelake.queries.trial import DEMO_SALT, last_arrival, create_trial_lakehouse
from tunelake.reports import audience, sessions, subscriptions
from tunelake.sources.archive import read_table, read_topics
from tunelake.topics import LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES, TOPICS


def user_latest_state(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Return each user's latest known plan and profile across all four topics."""
    return audience.latest_states(read_topics(spark, data_dir, TOPICS.values()), salt)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over rolling one-day, one-week and four-week windows."""
    return audience.rolling_active_users(read_table(spark, data_dir, PAGE_VIEWS.name))


def active_user_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and merge them to estimate distinct users over longer periods."""
    lake = create_trial_lakehouse(spark)
    events = get_latest_deliveries(
        read_table(spark, data_dir, PAGE_VIEWS.name), "user_id", "level"
    )
    sketches.write_daily_sketches(lake, events, "user_id")
    return sketches.estimate_users_by_period(sketches.sketch_table(lake).read())


def user_lifecycle_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed users per week."""
    return audience.weekly_lifecycle(read_table(spark, data_dir, PAGE_VIEWS.name))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in each later week."""
    return audience.cohort_retention(read_table(spark, data_dir, PAGE_VIEWS.name))


def user_listening_profile(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Return each listener's play volume, variety, favourite artist and longest streak."""
    return audience.listening_profiles(read_table(spark, data_dir, LISTENS.name), salt)


def session_summary(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Aggregate page views to one row per browser session."""
    return sessions.session_summary(read_table(spark, data_dir, PAGE_VIEWS.name), salt)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise page-to-page transitions, including session entry and exit pages."""
    return sessions.page_transitions(read_table(spark, data_dir, PAGE_VIEWS.name))


def page_upgrade_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page upgrades before the session ends."""
    return sessions.page_upgrade_chance(read_table(spark, data_dir, PAGE_VIEWS.name))


def guest_event_attribution(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Attribute anonymous page views to the user who logged in during the same session."""
    return sessions.guest_attribution(
        read_table(spark, data_dir, PAGE_VIEWS.name), salt
    )


def account_sharing(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Find accounts with concurrent listening sessions."""
    return sessions.account_sharing(read_table(spark, data_dir, LISTENS.name), salt)


def impossible_travel(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Find accounts whose location changes imply an impossible travel speed."""
    return sessions.impossible_travel(
        read_table(spark, data_dir, PAGE_VIEWS.name), salt
    )


def linked_accounts(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Group accounts connected by shared browser sessions into households."""
    return sessions.linked_accounts(
        read_topics(spark, data_dir, (PAGE_VIEWS, LOGINS)).values(), salt
    )


def star_activity_by_level(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Aggregate daily activity by each user's point-in-time subscription plan."""
    listens = get_latest_deliveries(
        read_table(spark, data_dir, LISTENS.name), "user_id", "song", "duration"
    )
    page_views = get_latest_deliveries(
        read_table(spark, data_dir, PAGE_VIEWS.name), "user_id"
    )
    activity = (
        measures.aggregate_user_activity(listens, page_views, "user_id")
        .select("*", pseudonymize_user_id(salt))
        .drop("user_id")
    )
    dim_user, changes = (
        read_table(spark, data_dir, name)
        for name in ("dim_user_prior", STATUS_CHANGES.name)
    )
    return subscriptions.activity_by_level(
        activity, subscriptions.level_history(dim_user, changes, salt)
    )


def subscriber_base_daily(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Count upgrades, downgrades, cancellations and paying users per day."""
    changes, dim_user = (
        read_table(spark, data_dir, name)
        for name in (STATUS_CHANGES.name, "dim_user_prior")
    )
    return subscriptions.subscriber_base(changes, dim_user, salt)


def paid_plan_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long users stay on the paid plan after upgrading, as of the archive's last status change."""
    changes = read_table(spark, data_dir, STATUS_CHANGES.name)
    return subscriptions.paid_survival(changes, last_arrival(changes))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free listeners at each funnel step: viewing the offer, paying, and playing a paid song."""
    return subscriptions.upgrade_funnel(read_table(spark, data_dir, PAGE_VIEWS.name))


def listening_around_status_change(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Compare a user's listening in the week before and after each plan change."""
    changes, listens = (
        read_table(spark, data_dir, topic.name) for topic in (STATUS_CHANGES, LISTENS)
    )
    return subscriptions.listening_around_changes(changes, listens, salt)
