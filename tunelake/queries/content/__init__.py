"""Song and artist reports over an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.operators.merge import replace_matching
from tunelake.plans.dimensions import build_song_dimension_rows
from tunelake.plans.measures import aggregate_top_content
from tunelake.queries.trial import DEMO_SALT
from tunelake.reports import content
from tunelake.sources.archive import read_table
from tunelake.topics import LISTENS


def trending_songs_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs per five-minute window, compared with the previous window."""
    return content.trending_songs(
        aggregate_top_content(
            get_latest_deliveries(_read_listens(spark, data_dir), "artist", "song")
        )
    )


def star_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty artists from the song fact and dimension tables."""
    events = get_latest_deliveries(
        _read_listens(spark, data_dir), "artist", "song", "duration"
    )
    dim_song = replace_matching(
        build_song_dimension_rows(events),
        read_table(spark, data_dir, "dim_song_prior"),
        ["song_id"],
    )
    return content.artist_chart(aggregate_top_content(events), dim_song)


def song_discovery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much daily listening goes to songs and artists that are new to the listener."""
    return content.daily_discovery(_read_listens(spark, data_dir))


def song_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants that split one song across several keys to the canonical key."""
    return content.spelling_variants(_read_listens(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate and how much of it is played."""
    return content.skip_rates(_read_listens(spark, data_dir))


def geo_listening_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listens by grid cell, using masked coordinates."""
    return content.listening_grid(_read_listens(spark, data_dir))


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that account for at least one percent of a week's plays."""
    return content.heavy_hitters(_read_listens(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by session co-occurrence."""
    return content.similar_artists(_read_listens(spark, data_dir))


def similar_listeners(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Find each listener's approximate nearest neighbour by listening taste."""
    return content.similar_listeners(_read_listens(spark, data_dir), salt)


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank songs by centrality in the graph of song-to-song transitions within sessions."""
    return content.song_flow_rank(_read_listens(spark, data_dir))


def _read_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTENS.name)
