"""Model backtests: each trains on archive data before a cutoff and predicts the following week."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tunelake.models import propensity, recommendations, segments, traffic
from tunelake.queries.trial import DEMO_SALT
from tunelake.sources.archive import read_table
from tunelake.topics import LISTENS, PAGE_VIEWS

BACKTEST_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    cut: datetime = BACKTEST_CUTOFF,
) -> DataFrame:
    """Return each known user's predicted probability of being inactive for a week, with the actual outcome."""
    return propensity.predict_churn(
        read_table(spark, data_dir, PAGE_VIEWS.name), cut, salt
    )


def upgrade_propensity(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    cut: datetime = BACKTEST_CUTOFF,
) -> DataFrame:
    """Return each free user's predicted probability of upgrading within a week, with the actual outcome."""
    return propensity.predict_upgrades(
        read_table(spark, data_dir, PAGE_VIEWS.name), cut, salt
    )


def song_recommendations(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    cut: datetime = BACKTEST_CUTOFF,
) -> DataFrame:
    """Recommend ten songs to each listener that they have not played before."""
    return recommendations.recommend_songs(
        read_table(spark, data_dir, LISTENS.name), cut, salt
    )


def listener_segments(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Cluster users into five behavioural segments, training on the full archive."""
    return segments.cluster_listeners(
        read_table(spark, data_dir, PAGE_VIEWS.name), salt
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly page views for the week after the cutoff."""
    return traffic.forecast_traffic(read_table(spark, data_dir, PAGE_VIEWS.name), cut)
