"""Models outperform a simple baseline on the holdout week, with no data leakage from that week."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import SALT, time_at, deliveries, values
from tests.comparing import assert_same_table, collect_as_arrow, run_sql
from tunelake.functions.clock import timestamp_literal
from tunelake.models.propensity import predict_churn, predict_upgrades
from tunelake.models.recommendations import PRIOR_PLAYS, recommend_songs
from tunelake.models.segments import cluster_listeners
from tunelake.models.traffic import forecast_traffic
from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.queries import models
from tunelake.queries.catalogue import exact_sql
from tunelake.sources.archive import read_table
from tunelake.topics import LISTENS, PAGE_VIEWS

CUTOFF = models.BACKTEST_CUTOFF


def run_and_check_query(
    spark, query, data_dir: str, prediction_col: str
) -> pd.DataFrame:
    """Run the query, check all columns except the prediction against the reference SQL, and return the result."""
    result = collect_as_arrow(query(spark, data_dir))
    assert_same_table(
        result.drop_columns(prediction_col), run_sql(exact_sql(query), data_dir)
    )
    assert result[prediction_col].null_count == 0
    return result.to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("query", "outcome", "score", "least_area"),
    [
        (models.churn_prediction, "churned", "churn_score", 0.68),
        (models.upgrade_propensity, "upgraded", "upgrade_score", 0.58),
    ],
)
def test_scores_meet_min_auc_on_holdout_week(
    spark, archives, query, outcome, score, least_area
):
    assert (
        run_and_check_query(spark, query, archives["awkward"], score)[score]
        .between(0, 1)
        .all()
    )
    users = run_and_check_query(spark, query, archives["sf0.1"], score)
    assert area_under_roc(users[score], users[outcome]) >= least_area


def test_scores_default_to_base_rate_without_history(spark):
    views = deliveries(spark, PAGE_VIEWS, (1, time_at(), {"user_id": 1}))
    assert values(
        predict_churn(views, time_at(days=1), SALT), "churned", "churn_score"
    ) == [(True, 0.5)]


@pytest.mark.parametrize(
    "predict",
    [
        lambda views: predict_churn(views, CUTOFF, SALT).select(
            "user_pseudo_id", "churn_score"
        ),
        lambda views: predict_upgrades(views, CUTOFF, SALT).select(
            "user_pseudo_id", "upgrade_score"
        ),
        lambda views: recommend_songs(views, CUTOFF, SALT).selectExpr(
            "user_pseudo_id || song_id AS pick", "score"
        ),
        lambda views: forecast_traffic(views, CUTOFF).select(
            "hour_start", "forecast_views"
        ),
    ],
    ids=["churn", "upgrade", "recommendations", "traffic"],
)
def test_predictions_ignore_events_at_or_after_cutoff(spark, archives, predict):
    events = get_latest_deliveries(
        read_table(spark, archives["sf0.01"], PAGE_VIEWS.name)
    )
    training_events = events.where(col("ingested_at") < timestamp_literal(CUTOFF))
    assert dict(values(predict(events))) == pytest.approx(
        dict(values(predict(training_events))), abs=1e-6
    )


def test_segments_have_low_within_cluster_variance(spark, archives):
    users = run_and_check_query(
        spark, models.listener_segments, archives["sf0.01"], "segment"
    )
    features = np.column_stack(
        [
            np.log(users.page_views),
            np.log(users.active_days),
            users.song_share,
            users.paid_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.9


@pytest.mark.parametrize("users", [[None], [1], [1, 2]])
def test_clustering_handles_fewer_users_than_segments(spark, users):
    views = deliveries(
        spark,
        PAGE_VIEWS,
        *((offset, time_at(), {"user_id": user}) for offset, user in enumerate(users)),
    )
    assert values(cluster_listeners(views, SALT), "segment") == [
        0 for user in users if user
    ]


@pytest.mark.parametrize("archive", ["awkward", "sf0.1"])
def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, archives, archive
):
    recs = collect_as_arrow(
        models.song_recommendations(spark, archives[archive])
    ).to_pandas()
    plays = run_sql(
        exact_sql(models.song_recommendations), archives[archive]
    ).to_pandas()
    training_songs = (
        plays[plays.heard_before].groupby("user_pseudo_id").song_id.agg(set)
    )
    holdout_songs = plays[plays.heard_after].groupby("user_pseudo_id").song_id.agg(set)
    listener_counts = plays[plays.heard_before].groupby("song_id").size()
    songs_by_popularity = listener_counts.sort_values(
        ascending=False, kind="stable"
    ).index.tolist()
    recs_by_user = dict(iter(recs.sort_values("pick_rank").groupby("user_pseudo_id")))
    assert set(recs.song_id) <= set(songs_by_popularity)

    hits = baseline_hits = 0
    for user, songs in training_songs.items():
        user_recs = recs_by_user.pop(user, recs.head(0))
        baseline_recs = [
            song for song in songs_by_popularity[: len(songs) + 10] if song not in songs
        ][:10]
        assert user_recs.pick_rank.tolist() == list(range(1, len(baseline_recs) + 1))
        assert (
            user_recs.score.is_monotonic_decreasing
            and user_recs.song_id.is_unique
            and songs.isdisjoint(user_recs.song_id)
        )
        hits += len(holdout_songs.get(user, set()).intersection(user_recs.song_id))
        baseline_hits += len(holdout_songs.get(user, set()).intersection(baseline_recs))
    assert not recs_by_user
    assert len(holdout_songs) < 500 or hits >= 1.15 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(3)
    plays = pd.DataFrame(
        {"user_id": rng.zipf(1.6, 400) % 12, "artist": rng.zipf(1.5, 400) % 9}
    )
    plays = plays.assign(song=rng.zipf(1.3, 400) % 15).astype(
        {"artist": str, "song": str}
    )
    listens = deliveries(
        spark,
        LISTENS,
        *(
            (offset, time_at(), play)
            for offset, play in enumerate(plays.to_dict("records"))
        ),
    )

    listener_counts = plays.drop_duplicates().groupby(["artist", "song"]).size()
    expected = []
    for _, user_plays in plays.groupby("user_id"):
        candidates = listener_counts.drop(list(zip(user_plays.artist, user_plays.song)))
        scores = (
            count
            * (
                (user_plays.artist == artist).sum() / listener_counts[artist].sum()
                + PRIOR_PLAYS / listener_counts.sum()
            )
            for (artist, _), count in candidates.items()
        )
        expected += [
            score / (len(user_plays) + PRIOR_PLAYS) for score in sorted(scores)[-3:]
        ]
    assert values(
        recommend_songs(listens, time_at(1), SALT, picks=3), "score"
    ) == pytest.approx(sorted(expected))


@pytest.mark.parametrize("archive", ["awkward", "sf0.1"])
def test_forecast_beats_mean_baseline(spark, archives, archive):
    hourly_views = run_sql(
        exact_sql(models.traffic_forecast), archives[archive]
    ).sort_by("hour_start")
    result = collect_as_arrow(models.traffic_forecast(spark, archives[archive]))
    assert_same_table(result.drop_columns("forecast_views"), hourly_views[504:])
    holdout = result.to_pandas()
    baseline = hourly_views[:504].to_pandas().actual_views.mean()
    assert (holdout.forecast_views >= 0).all()
    mae, baseline_mae = (
        (holdout.actual_views - forecast).abs().mean()
        for forecast in (holdout.forecast_views, baseline)
    )
    assert baseline < 100 or mae <= 0.6 * baseline_mae
