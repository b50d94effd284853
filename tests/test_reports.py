"""Test each report on synthetic events against hand-computed results, covering ties, nulls and boundary cases."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from tests.builders import SALT, time_at, deliveries, messages, pseudo_id, values
from tunelake.operators.frames import create_local_df
from tunelake.reports import (
    audience,
    content,
    ingestion,
    platform,
    sessions,
    subscriptions,
)
from tunelake.sources.messages import MESSAGE_COLUMNS
from tunelake.topics import LISTENS, PAGE_VIEWS, STATUS_CHANGES

START_MS = 1000 * int(time_at().timestamp())
DAY, WEEK = 24 * 60, 7 * 24 * 60
SONG_PLAYS_SCHEMA = "window_start timestamp, song_id string, play_count bigint"


@pytest.fixture
def events(spark):
    """Return a factory that builds bronze rows from a header and tuples. `minute` sets the ingestion time; `offset` defaults to the row index."""

    def build_events(header: str, *rows: tuple):
        records = [dict(zip(header.split(), row, strict=True)) for row in rows]
        delivery_rows = (
            (row.get("offset", index), time_at(row.get("minute", 0)), row)
            for index, row in enumerate(records)
        )
        return deliveries(spark, PAGE_VIEWS, *delivery_rows)

    return build_events


def day(day_offset: int) -> date:
    return time_at(days=day_offset).date()


def test_latest_state_prefers_non_null_timestamps_and_status_changes_on_ties(events):
    bronze = {
        LISTENS.name: events(
            "user_id ts level zip",
            (1, 5, "free", "1"),
            (1, None, "x", "2"),
            (2, None, None, "12"),
        ),
        STATUS_CHANGES.name: events(
            "user_id ts level", (1, 5, "paid"), (None, 9, "free")
        ),
    }
    assert values(audience.latest_states(bronze, SALT), "level", "zip") == [
        (None, "12**"),
        ("paid", None),
    ]


def test_weekly_active_users_exclude_users_inactive_for_seven_days(events):
    views = events(
        "user_id minute", (1, 0), (2, DAY), (1, 7 * DAY), (3, 8 * DAY), (None, 9 * DAY)
    )
    rows = values(
        audience.rolling_active_users(views),
        "day",
        "daily_users",
        "weekly_users",
        "monthly_users",
    )
    inactive_days = [(day(day_offset), 0, 2, 2) for day_offset in range(2, 7)]
    assert rows == [
        (day(0), 1, 1, 1),
        (day(1), 1, 2, 2),
        *inactive_days,
        (day(7), 1, 2, 2),
        (day(8), 1, 2, 3),
    ]


def test_lifecycle_weeks_start_on_monday_at_midnight(events):
    views = events(
        "user_id minute", (1, WEEK - 721), (1, WEEK - 720), (2, 0), (2, 2 * WEEK)
    )
    expected = [
        (day(0), 2, 2, 0, 0, 0),
        (day(7), 1, 0, 1, 0, 1),
        (day(14), 1, 0, 0, 1, 1),
    ]
    assert values(audience.weekly_lifecycle(views)) == expected


def test_cohort_includes_users_first_seen_later_and_excludes_unregistered_users(events):
    views = events(
        "user_id registration minute",
        (1, START_MS, 0),
        (1, None, WEEK),
        (2, START_MS, WEEK),
        (3, None, 0),
    )
    assert values(audience.cohort_retention(views)) == [
        (day(0), 0, 1, 2, 0.5),
        (day(0), 1, 2, 2, 1.0),
    ]


def test_listening_profile_breaks_artist_ties_by_name_and_resets_streaks_at_gaps(
    events,
):
    plays = [
        (1, "b", "x", 10.0, 0),
        (1, "a", "x", None, DAY),
        (1, None, "y", 5.0, 3 * DAY),
    ]
    profiles = audience.listening_profiles(
        events("user_id artist song duration minute", *plays), SALT
    )
    assert values(profiles) == [(pseudo_id(1), 3, 15.0, 2, 3, 2, "a", 1)]


def test_k_anonymity_threshold_is_inclusive_and_null_zip_forms_a_group(events):
    views = events(
        "user_id zip", (1, "12345"), (2, "12399"), (3, None), (3, None), (None, None)
    )
    rows = values(
        audience.anonymity_audit(views, min_crowd=2),
        "zip",
        "users",
        "event_count",
        "at_risk",
    )
    assert rows == [(None, 1, 2, True), ("123**", 2, 2, False)]


def test_trending_songs_compare_with_previous_window_even_outside_top_n(spark):
    plays = [
        (time_at(0), "b", 2),
        (time_at(0), "a", 2),
        (time_at(0), "c", 1),
        (time_at(5), "c", 3),
        (time_at(15), "c", 1),
    ]
    assert values(
        content.trending_songs(create_local_df(spark, plays, SONG_PLAYS_SCHEMA), size=2)
    ) == [
        (time_at(0), 1, "a", 2, 0, 0.4),
        (time_at(0), 2, "b", 2, 0, 0.4),
        (time_at(5), 1, "c", 3, 1, 1.0),
        (time_at(15), 1, "c", 1, 0, 1.0),
    ]


def test_artist_chart_excludes_unknown_songs_and_reports_previous_rank_outside_top_n(
    spark,
):
    plays = [
        (time_at(), "a1", 2),
        (time_at(), "b1", 2),
        (time_at(), "unknown", 9),
        (time_at(WEEK), "b1", 1),
        (time_at(WEEK), "b2", 1),
    ]
    songs = create_local_df(
        spark,
        [("a1", "A"), ("b1", "B"), ("b2", "B")],
        "song_id string, artist_name string",
    )
    chart = content.artist_chart(
        create_local_df(spark, plays, SONG_PLAYS_SCHEMA), songs, size=1
    )
    assert values(chart) == [(day(0), 1, "A", 2, 1, None), (day(7), 1, "B", 2, 2, 2)]


def test_heavy_hitter_threshold_is_inclusive(events):
    listens = events("artist song", *(("a", song) for song in [*"xxxxxyyz", None]))
    assert values(
        content.heavy_hitters(listens, min_percent=25), "plays", "week_plays"
    ) == [(2, 8), (5, 8)]


def test_song_discovery_is_counted_once_per_user(events):
    plays = [
        (1, "a", "x", 0),
        (1, "a", "x", 0),
        (1, "a", "y", DAY),
        (2, "a", "x", DAY),
        (None, "b", "z", DAY),
    ]
    discoveries = content.daily_discovery(events("user_id artist song minute", *plays))
    assert values(discoveries) == [(day(0), 2, 1, 1, 0.5), (day(1), 2, 2, 1, 1.0)]


def test_spelling_variants_differ_only_by_case_whitespace_and_unicode_form(events):
    listens = events("artist song", ("É", "x  y"), *[("é ", "X y")] * 2, ("é", "xy"))
    variants = content.spelling_variants(listens).selectExpr(
        "song", "song_id = main_song_id AS is_main", "group_plays"
    )
    assert values(variants) == [("X y", True, 3), ("x  y", False, 3)]


def test_song_played_exactly_halfway_is_not_counted_as_skipped(events):
    plays = [(0, 10.0), (5000, 10.0), (9999, 0.0), (20_000, 10.0)]
    listens = events(
        "session_id artist song ts duration", *((1, "a", "x", *play) for play in plays)
    )
    assert values(content.skip_rates(listens).drop("song_id")) == [
        (2, 1, 0.5, pytest.approx(0.49995))
    ]


def test_listening_grid_rounds_half_up_and_drops_invalid_coordinates(events):
    plays = [
        (1.05, 2.04, 1, "paid", "b"),
        (1.14, 1.95, None, "PAID", "a"),
        (200.0, 0.0, 2, "paid", "c"),
    ]
    assert values(
        content.listening_grid(events("lon lat user_id level artist", *plays))
    ) == [(1.1, 2, 2, 1, 0.5, "a")]


def test_similar_artists_share_at_least_two_sessions(events):
    listens = events(
        "session_id artist",
        *zip([1, 1, 1, 2, 2, 3, 3, None], "aababacc"),
        (1, ""),
        (2, ""),
    )
    assert values(content.similar_artists(listens)) == [
        ("a", 1, "b", 2, 2 / 3),
        ("b", 1, "a", 2, 2 / 3),
    ]


def test_song_flow_ignores_self_loops_and_redistributes_dangling_node_rank(events):
    listens = events(
        "session_id artist ts song", *((1, "a", *play) for play in enumerate("xxy"))
    )
    ranked_df = content.song_flow_rank(listens, steps=1)
    assert values(ranked_df, "moves_in", "score") == [
        (0, pytest.approx(0.2875)),
        (1, pytest.approx(0.7125)),
    ]


def test_health_rollup_counts_distinct_users_per_period(events):
    rollup = platform.health_rollup(
        events("user_id status minute", (1, 400, 59.9), (1, 399, 60), (None, None, 60))
    )
    rows = values(rollup, "grain", "active_users", "total_page_views", "total_errors")
    assert rows == [
        ("all", 1, 3, 1),
        ("day", 1, 3, 1),
        ("hour", 1, 1, 1),
        ("hour", 1, 2, 0),
    ]


def test_user_agent_parsing_ignores_quotes_and_defaults_to_unknown(events):
    user_agents = [
        ('"App/1.2 (OS; phone)"', 1, 500),
        ("App/1.9 (OS; phone)", 1, None),
        (None, None, 200),
    ]
    rates = platform.client_error_rates(
        events("user_agent user_id status", *user_agents)
    )
    assert values(rates) == [
        ("App", "1", "phone", 2, 1, 1, 0.5),
        ("unknown", "unknown", "unknown", 1, 0, 0, 0.0),
    ]


def test_error_spike_must_exceed_threshold_and_requires_previous_day_baseline(events):
    statuses_by_hour = {0: [500, 200, 200, 200], 24: [500, 200], 49: [200], 50: [404]}
    views = events(
        "minute status",
        *(
            (60 * hour, status)
            for hour in statuses_by_hour
            for status in statuses_by_hour[hour]
        ),
    )
    rows = values(
        platform.error_spikes(views, min_errors=1, factor=2),
        "hour_start",
        "baseline_rate",
        "is_spike",
    )
    assert [row[1:] for row in rows] == [
        (None, False),
        (0.25, False),
        (None, False),
        (0.0, True),
    ]


def test_concurrent_plays_span_hours_with_exclusive_end_times(events):
    listens = events(
        "ts duration",
        (3_590_000, 20.0),
        (3_600_000, 10.9),
        (3_610_000, 5.0),
        (3_600_000, -1.0),
    )
    assert values(platform.concurrent_plays(listens), "peak_plays", "played_ms") == [
        (1, 10_000),
        (2, 25_000),
    ]


def test_success_ends_streak_including_failures_with_same_timestamp(spark):
    runs = [
        (0, "FAILED"),
        (0, "FAILED"),
        (5, "SUCCESS"),
        (5, "FAILED"),
        (7, None),
        (10, "FAILED"),
    ]
    schema = (
        "bucket_name string, table_name string, processed_at timestamp, status string"
    )
    streaks = platform.failure_streaks(
        create_local_df(
            spark,
            (("b", "t", time_at(minute), status) for minute, status in runs),
            schema,
        )
    )
    assert values(streaks) == [
        ("b", "t", time_at(0), time_at(5), 2, time_at(5)),
        ("b", "t", time_at(10), time_at(10), 1, None),
    ]


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    payloads = ['{"ts": 1, "ts": "x", "new": null}', '{"ts": 2}', "[1]", None]
    drift = ingestion.schema_drift(
        messages(spark, LISTENS, *((0, time_at(), payload) for payload in payloads))
    )
    rows = values(drift, "json_key", "json_kind", "deliveries", "declared")
    assert rows == [
        ("new", "null", 1, False),
        ("ts", "number", 1, True),
        ("ts", "string", 1, True),
    ]


def test_longest_offset_gap_breaks_ties_by_lowest_offset(events):
    gaps = ingestion.offset_gaps({"t": events("offset", *zip([1, 1, 4, 5, 8]))})
    assert values(gaps) == [("t", 0, 5, 4, 1, 1, 8, 2, 4, 2, 2)]


def test_redelivery_horizon_is_inclusive(events):
    bronze = {"t": events("offset minute", (1, 0), (1, 0), (1, 1), (1, 1.5), (2, 9))}
    assert values(ingestion.redelivery_delays(bronze, [60])) == [("t", 60, 3, 1)]


def test_consumer_lag_counts_message_as_consumed_on_first_delivery(spark):
    rows = [
        ("t", 0, offset, None, time_at(0), time_at(minute))
        for offset, minute in [(1, 5), (2, 4.9), (1, 10)]
    ]
    lag = ingestion.consumer_lag(create_local_df(spark, rows, MESSAGE_COLUMNS))
    assert values(lag) == [
        ("t", time_at(0), 2, 1, 0.2, 1, 1),
        ("t", time_at(5), 0, 1, 0.2, 0, 0),
    ]


def test_late_events_use_watermark_from_earlier_batches_only(events):
    bronze = {
        "t": events(
            "minute ts", (0, 100_000), (0, 0), (1, 40_000), (1, 39_999), (1, None)
        )
    }
    assert values(ingestion.late_events(bronze, [60])) == [
        ("t", day(0), 60, 4, 1, 0.25)
    ]


def test_ingest_delays_allow_negative_delays_but_exclude_negative_event_times(events):
    bronze = {
        "t": events("ts", *zip([START_MS - 10, START_MS - 20, START_MS + 5, -1, None]))
    }
    assert values(ingestion.ingest_delays(bronze)) == [
        ("t", day(0), 3, -5, 10, 20, 20, 20)
    ]


def test_listen_view_reconciliation_uses_null_safe_equality(events):
    header = "session_id item_in_session song page"
    listens = events(
        header,
        (1, 0, None, None),
        (1, 1, None, None),
        (1, 2, "x", None),
        *[(1, 3, "x", None)] * 2,
    )
    views = events(
        header,
        (1, 0, None, "NextSong"),
        (1, 2, "x", "Home"),
        *((1, n, "x", "NextSong") for n in (1, 3, 4)),
    )
    mismatches = values(
        ingestion.listen_view_mismatches(listens, views), "item_in_session", "problem"
    )
    assert mismatches == [
        (1, "mismatch"),
        (2, "listen_only"),
        (3, "repeated"),
        (4, "view_only"),
    ]


def test_column_profile_distinguishes_nulls_from_blanks_and_counts_characters(spark):
    df = create_local_df(
        spark, [(None, 1), ("", 1), (" ", None), ("🎵🎵", 2)], "song string, n int"
    )
    profile = ingestion.column_profile({"t": df})
    assert values(profile) == [
        ("t", "n", 4, 1, None, None, 2),
        ("t", "song", 4, 1, 2, 2, 3),
    ]


@pytest.fixture
def visits(events):
    """Return page views for a multi-user session whose first two views share a timestamp, plus a guest session."""
    views = [
        (1, 5, 0, "Help", 1),
        (1, 5, None, "Home", None),
        (1, 6, 0, "Home", 2),
        (1, 7, 0, "Buy", None),
    ]
    return events(
        "session_id ts item_in_session page user_id",
        *views,
        (2, 1, 0, "Help", None),
        (2, None, 0, "Buy", 3),
    )


def test_session_summary_sorts_null_item_in_session_first(visits):
    expected = [
        (1, pseudo_id(1), 5, 7, "Home", "Buy", 4, 0, 0, 2),
        (2, None, 1, 1, "Help", "Help", 1, 0, 0, 0),
    ]
    assert values(sessions.session_summary(visits, SALT)) == expected


def test_page_transitions_include_session_start_and_end(visits):
    half_share_transitions = [
        ("(start)", "Help"),
        ("(start)", "Home"),
        ("Help", "(end)"),
        ("Help", "Home"),
        ("Home", "Buy"),
    ]
    expected = [
        ("Buy", "(end)", 1.0),
        *(
            (*transition, 0.5)
            for transition in [*half_share_transitions, ("Home", "Help")]
        ),
    ]
    assert values(
        sessions.page_transitions(visits), "from_page", "to_page", "share"
    ) == sorted(expected)


def test_upgrade_probabilities_handle_cycles(visits):
    probabilities = values(sessions.page_upgrade_chance(visits, goal="Buy"))
    assert probabilities == [
        ("Buy", 1, 1.0),
        ("Help", 2, pytest.approx(1 / 3)),
        ("Home", 2, pytest.approx(2 / 3)),
    ]


def test_guest_attribution_prefers_next_user_and_falls_back_to_previous(visits):
    attributions = values(
        sessions.guest_attribution(visits, SALT),
        "kafka_offset",
        "user_pseudo_id",
        "method",
    )
    assert attributions == [
        (1, pseudo_id(1), "next"),
        (3, pseudo_id(2), "previous"),
        (4, None, "none"),
    ]


def test_account_sharing_treats_touching_sessions_as_overlapping(events):
    listens = events(
        "user_id session_id ts",
        (1, 1, 0),
        (1, 1, 10),
        (1, 2, 10),
        (1, 3, 11),
        (2, 4, 0),
        (2, 5, 1),
    )
    assert values(sessions.account_sharing(listens, SALT)) == [
        (pseudo_id(1), 3, 2, 2, 10)
    ]


def test_impossible_travel_requires_both_distance_and_speed_thresholds(events):
    # Ten degrees of longitude at the equator is 1,112 km.
    locations = [
        (0, 0.0),
        (7_200_000, 10.0),
        (7_200_001, 11.0),
        (7_200_001, 1.0),
        (7_200_002, 999.0),
    ]
    views = events(
        "user_id lat ts lon", *((1, 0.0, *location) for location in locations)
    )
    assert values(sessions.impossible_travel(views, SALT)) == [
        (pseudo_id(1), 1, 7_200_001, 1112)
    ]


def test_accounts_are_linked_transitively_but_not_through_null_sessions(events):
    views = events(
        "user_id session_id",
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        (3, None),
        (4, None),
        (None, 1),
    )
    group_sizes = dict(
        values(sessions.linked_accounts([views], SALT), "user_pseudo_id", "group_size")
    )
    assert group_sizes == {
        pseudo_id(user): size for user, size in [(1, 3), (2, 3), (3, 3), (4, 1)]
    }


def test_activity_uses_level_as_of_window_start(spark, events):
    user_dim = create_local_df(
        spark, [], "user_pseudo_id string, level string, start_date timestamp"
    )
    changes = events("user_id level minute", (1, "free", 5), (1, "paid", 6))
    levels = subscriptions.level_history(user_dim, changes, SALT)
    schema = "user_pseudo_id string, window_start timestamp, listen_duration double, page_views bigint"
    activity = create_local_df(
        spark,
        ((pseudo_id(1), time_at(minute), 0.0, minute) for minute in (0, 5, 10)),
        schema,
    )
    by_level = subscriptions.activity_by_level(activity, levels)
    assert values(by_level, "page_views", "level") == [
        (0, "unknown"),
        (5, "free"),
        (10, "paid"),
    ]


def test_repeat_upgrade_adds_no_subscriber_and_cancellation_overrides_level(
    spark, events
):
    schema = "user_pseudo_id string, level string, start_date timestamp"
    user_dim = create_local_df(spark, [(pseudo_id(1), "paid", time_at(-WEEK))], schema)
    changes = [
        (1, None, "paid", 0),
        (2, None, " PAID", 0),
        (1, "Cancelled", "paid", 2 * DAY),
    ]
    subscribers = subscriptions.subscriber_base(
        events("user_id auth level minute", *changes), user_dim, SALT
    )
    assert values(subscribers) == [
        (day(0), 2, 0, 0, 2),
        (day(1), 0, 0, 0, 2),
        (day(2), 0, 0, 1, 1),
    ]


def test_paid_survival_right_censors_active_subscriptions(events):
    changes = [
        (1, "paid", 0),
        (1, "paid", 1),
        (1, "free", DAY),
        (2, "paid", 0),
        (2, "free", 3 * DAY),
    ]
    survival = subscriptions.paid_survival(
        events("user_id level minute", *changes), now=time_at(2 * DAY)
    )
    assert values(survival) == [(1, 2, 1, 0, 0.5), (2, 1, 0, 1, 0.5)]


def test_funnel_steps_count_only_in_order(events):
    steps = [
        ("NextSong", "free"),
        ("Upgrade", None),
        ("Submit Upgrade", None),
        ("NextSong", "paid"),
    ]
    timestamps_by_user = {1: [1, 2, 3, 4], 2: [1, 3, 2, 4], 3: [2, 1, 3, 4]}
    rows = (
        (user, ts, *step)
        for user in timestamps_by_user
        for ts, step in zip(timestamps_by_user[user], steps)
    )
    views = events("user_id ts page level", *rows)
    assert values(subscriptions.upgrade_funnel(views)) == [(day(0), 3, 2, 1, 1, 1 / 3)]


def test_listening_around_changes_sums_extreme_and_non_finite_durations(events):
    durations = {
        1: [1e18, 1e18],
        2: [math.inf, 1.0],
        3: [1e-10],
        4: [math.inf, -math.inf],
        5: [None, -1.0, 5e-324],
    }
    plays = [
        (user, -10, duration) for user in durations for duration in durations[user]
    ]
    plays += [
        (user, *play)
        for user in durations
        for play in [(-10.1, 1e300), (0, 0.1), (9.9, 200.5), (10, math.nan)]
    ]
    changes = events("user_id", *zip([*durations, 6]))
    listens = events("user_id minute duration", *plays)
    totals_df = subscriptions.listening_around_changes(
        changes, listens, SALT, timedelta(minutes=10)
    )
    _, plays_before, duration_before, duration_after = zip(
        *values(totals_df, "kafka_offset", "plays_before", *totals_df.columns[-2:])
    )
    assert plays_before == (2, 2, 1, 2, 3, 0)
    assert duration_before == pytest.approx(
        [2e18, math.inf, 1e-10, math.nan, -1.0, 0.0], rel=1e-12, abs=0, nan_ok=True
    )
    assert duration_after == pytest.approx([200.6] * 5 + [0.0], rel=1e-12)
