"""Song and artist reports. `listens` is a bronze table; charts are built from the song fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tunelake.functions.clock import FIVE_MINUTES, shift_timestamp, utc_day, utc_week
from tunelake.functions.events import (
    has_valid_duration,
    is_on_plan,
    normalize_text,
    all_not_null,
    song_id,
    total,
)
from tunelake.functions.masking import mask_coordinate, pseudonymize_user_id
from tunelake.functions.places import has_valid_coordinates
from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.operators.frames import union_all
from tunelake.operators.graphs import page_rank
from tunelake.operators.ranking import most_frequent, top_k
from tunelake.operators.similarity import (
    find_nearest_neighbours,
    find_overlapping_pairs,
)
from tunelake.operators.timeline import next_row, previous_row, with_rank
from tunelake.reports.sessions import with_session_scans, session_events
from tunelake.session import materialize


def trending_songs(top_content: DataFrame, size: int = 5) -> DataFrame:
    """Return the most played songs per window, with their share of plays and previous window's play count."""
    top_songs = top_k(
        top_content,
        ["window_start"],
        [desc("play_count"), "song_id"],
        size,
        "chart_rank",
    )
    window_totals = top_content.groupBy("window_start").agg(
        F.sum("play_count").alias("window_plays")
    )
    previous_counts = top_content.select(
        shift_timestamp("window_start", FIVE_MINUTES).alias("window_start"),
        "song_id",
        col("play_count").alias("before"),
    )
    return (
        top_songs.join(window_totals, "window_start")
        .join(previous_counts, ["window_start", "song_id"], "left")
        .select(
            "window_start",
            "chart_rank",
            "song_id",
            "play_count",
            coalesce("before", lit(0)).alias("previous_count"),
            (col("play_count") / col("window_plays")).alias("share"),
        )
    )


def artist_chart(
    top_content: DataFrame, dim_song: DataFrame, size: int = 20
) -> DataFrame:
    """Return each week's top artists with their previous week's rank, even if it was outside the chart.

    The fact table is aggregated by week and song before the dimension join, so popular songs don't skew it.
    """
    weekly_songs = top_content.groupBy(
        utc_week("window_start").alias("week_start"), "song_id"
    ).sum("play_count")
    weekly_artists = (
        weekly_songs.toDF("week_start", "song_id", "plays")
        .join(dim_song, "song_id")
        .groupBy("week_start", "artist_name")
        .agg(F.sum("plays").alias("plays"), count("*").alias("songs"))
    )
    weekly_artists = materialize(weekly_artists, "artist-weeks")
    top_artists = top_k(
        weekly_artists,
        ["week_start"],
        [desc("plays"), "artist_name"],
        size,
        "chart_rank",
    )
    previous_ranks = with_rank(
        weekly_artists, ["week_start"], "plays", "artist_name", "previous_rank"
    ).select(
        date_add("week_start", 7).alias("week_start"),
        "artist_name",
        col("previous_rank").cast("int"),
    )
    chart = top_artists.join(previous_ranks, ["week_start", "artist_name"], "left")
    return chart.select(
        "week_start", "chart_rank", "artist_name", "plays", "songs", "previous_rank"
    )


def heavy_hitters(listens: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the songs that account for at least `min_percent` percent of a week's plays.

    Map-side aggregation makes exact counts nearly as cheap as a sketch. Only a week's top
    `100 / min_percent` songs can qualify, so only those are joined to the weekly total.
    """
    events = get_latest_deliveries(listens, song_id()).filter(all_not_null("song_id"))
    weekly_songs = events.groupBy(
        utc_week("ingested_at").alias("week_start"), "song_id"
    ).agg(count("*").alias("plays"))
    weekly_totals = weekly_songs.groupBy("week_start").agg(
        F.sum("plays").alias("week_plays")
    )
    candidates = top_k(
        weekly_songs,
        ["week_start"],
        [desc("plays"), "song_id"],
        100 // min_percent,
        "place",
    ).drop("place")
    return candidates.join(weekly_totals, "week_start").filter(
        100 * col("plays") >= min_percent * col("week_plays")
    )


def daily_discovery(listens: DataFrame) -> DataFrame:
    """Count daily plays by known users, and how many were a user's first play of a song or artist."""
    events = get_latest_deliveries(listens, "user_id", "artist", "song").filter(
        all_not_null("user_id", "artist", "song")
    )
    plays = events.withColumn("day", utc_day("ingested_at"))
    first_song_plays = plays.groupBy("user_id", "artist", "song").agg(
        F.min("day").alias("day")
    )
    first_artist_plays = first_song_plays.groupBy("user_id", "artist").agg(
        F.min("day").alias("day")
    )
    metric_sources = {
        "plays": plays,
        "new_songs": first_song_plays,
        "new_artists": first_artist_plays,
    }
    return (
        union_all(
            df.select("day", lit(1).alias(name)) for name, df in metric_sources.items()
        )
        .groupBy("day")
        .agg(*(total(name).alias(name) for name in metric_sources))
        .withColumn("discovery_rate", col("new_songs") / col("plays"))
    )


def spelling_variants(listens: DataFrame) -> DataFrame:
    """Map songs that differ only in case, whitespace or Unicode form to the ID of their most played spelling.

    Text is normalised once per spelling, not once per play.
    """
    events = get_latest_deliveries(listens, "artist", "song").filter(
        all_not_null("artist", "song")
    )
    play_counts = events.groupBy("artist", "song").agg(
        song_id(), count("*").alias("plays")
    )
    spellings = play_counts.withColumn(
        "plain", array(normalize_text("artist"), normalize_text("song"))
    )
    variant_groups = spellings.groupBy("plain").agg(
        min_by("song_id", struct(-col("plays"), "artist", "song")).alias(
            "main_song_id"
        ),
        F.sum("plays").alias("group_plays"),
        count("*").alias("spellings"),
    )
    return spellings.join(variant_groups.filter(col("spellings") > 1), "plain").drop(
        "plain", "spellings"
    )


def skip_rates(listens: DataFrame) -> DataFrame:
    """Compute each song's skip rate. A play is a skip if the session's next song starts before its midpoint."""
    events = with_session_scans(
        session_events(listens, song_id(), "duration"), listens, after=next_row("ts")
    )
    eligible_plays = events.filter(
        all_not_null("after", "song_id") & has_valid_duration()
    )
    gap_ms = col("after.ts").cast("double") - col("ts")
    duration_ms = 1000 * col("duration")
    skip_count = count_if(gap_ms < duration_ms / 2)
    return eligible_plays.groupBy("song_id").agg(
        count("*").alias("judged_plays"),
        skip_count.alias("skips"),
        (skip_count / count("*")).alias("skip_rate"),
        avg(least(gap_ms / duration_ms, lit(1.0))).alias("mean_completion"),
    )


def listening_grid(listens: DataFrame) -> DataFrame:
    """Compute plays, distinct listeners, paid share and top artist per grid cell of masked coordinates."""
    events = get_latest_deliveries(
        listens, "lon", "lat", "user_id", "artist", is_on_plan("paid").alias("is_paid")
    )
    geolocated = events.filter(has_valid_coordinates())
    cell_key = [mask_coordinate("lon"), mask_coordinate("lat")]
    cell_stats = geolocated.groupBy(*cell_key).agg(
        count("*").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        (count_if("is_paid") / count("*")).alias("paid_share"),
    )
    artist_counts = geolocated.groupBy(*cell_key, "artist").count()
    top_artists = artist_counts.groupBy("lon", "lat").agg(
        most_frequent("artist", "count").alias("top_artist")
    )
    return cell_stats.join(top_artists, ["lon", "lat"])


def similar_artists(listens: DataFrame, size: int = 10) -> DataFrame:
    """Return the most similar artists for each artist, by exact Jaccard similarity of their session sets."""
    events = get_latest_deliveries(listens, "artist", "session_id").filter(
        all_not_null("session_id") & (col("artist") != "")
    )
    pairs = find_overlapping_pairs(
        events.select("artist", "session_id").toDF("owner", "member")
    )
    return top_k(
        pairs, ["owner"], [desc("jaccard"), "other"], size, "similar_rank"
    ).select(
        col("owner").alias("artist"),
        "similar_rank",
        col("other").alias("other_artist"),
        col("shared").alias("shared_sessions"),
        "jaccard",
    )


def similar_listeners(listens: DataFrame, salt: str, min_songs: int = 10) -> DataFrame:
    """Find the approximate nearest neighbour, by song set, of each listener with at least `min_songs` songs."""
    song_hash = when(all_not_null("artist", "song"), xxhash64("artist", "song"))
    events = get_latest_deliveries(
        listens, col("user_id").alias("owner"), song_hash.alias("member")
    )
    return find_nearest_neighbours(
        events.filter(all_not_null("owner", "member")), min_songs
    ).select(
        pseudonymize_user_id(salt, "owner"),
        col("size").alias("songs"),
        pseudonymize_user_id(salt, "other").alias("neighbour_id"),
        "jaccard",
    )


def song_flow_rank(listens: DataFrame, steps: int = 10) -> DataFrame:
    """Compute PageRank over the graph of song-to-song transitions within sessions."""
    events = session_events(listens, song_id()).filter(all_not_null("song_id"))
    transitions = with_session_scans(
        events, listens, before=previous_row("song_id")
    ).select("before.song_id", "song_id")
    # A session's first song has a null source, so every song appears as a target.
    edges = (
        transitions.toDF("source", "target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    edges = materialize(edges, "song-moves")
    is_song_change = col("source") != col("target")
    nodes = edges.groupBy(col("target").alias("node")).agg(
        total(when(is_song_change, col("weight"))).alias("moves_in")
    )
    return (
        page_rank(nodes, edges.filter(is_song_change), steps)
        .join(nodes, "node")
        .withColumnRenamed("node", "song_id")
    )
