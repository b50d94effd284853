"""Song recommendations from a smoothed model of each listener's artist preferences.

The model assumes a listener chooses an artist, then one of that artist's songs:

    P(song) = (user's plays of artist + prior * artist's share of all listeners) / (user's plays + prior)
              * song's share of the artist's listeners

For any listener, songs by the same artist therefore follow that artist's popularity ranking, and songs
by unplayed artists follow the global ranking. The best unplayed songs must be near the top of these
rankings, so no listener needs to be scored against the full catalogue.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence

from tunelake.functions.clock import timestamp_literal
from tunelake.functions.events import all_not_null, song_id, total
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.operators.frames import union_all
from tunelake.operators.ranking import top_k
from tunelake.operators.skew import join_lookup, with_group_aggregate
from tunelake.operators.timeline import with_rank
from tunelake.session import IterationCheckpointer, materialize

NUM_RECOMMENDATIONS = 10

# Smoothing strength: at this many plays, a listener's history has the same weight as the global prior.
PRIOR_PLAYS = 100


def recommend_songs(
    listens: DataFrame,
    cutoff: datetime,
    salt: str,
    picks: int = NUM_RECOMMENDATIONS,
    prior_plays: float = PRIOR_PLAYS,
) -> DataFrame:
    """Recommend the top `picks` unplayed songs for each listener, using events ingested before the cutoff."""
    events = get_latest_deliveries(listens, "user_id", "artist", song_id())
    training = events.filter(
        all_not_null("user_id", "song_id")
        & (col("ingested_at") < timestamp_literal(cutoff))
    )
    checkpointer = IterationCheckpointer(listens.sparkSession, "heard")
    user_songs = training.groupBy("user_id", "song_id").agg(
        F.min("artist").alias("artist"), count("*").alias("plays")
    )
    user_songs = checkpointer.store(user_songs, listeners=count("*"))
    song_ranks = _rank_songs(user_songs)
    user_artists = _aggregate_plays(user_songs, "user_id", "artist")
    users = _aggregate_plays(user_songs, "user_id")

    # Over-fetch from each ranking by the number of songs already played, so enough remain after the anti join.
    max_rank = col("heard") + picks
    artist_candidates = _explode_ranks(user_artists, max_rank, "artist_place").join(
        song_ranks, ["artist", "artist_place"]
    )
    global_candidates = join_lookup(
        _explode_ranks(users, max_rank, "place"), song_ranks.drop("artist"), "place"
    )
    global_candidates = global_candidates.filter(all_not_null("song_id")).withColumn(
        "plays", lit(0)
    )
    prior_weight = prior_plays / max(checkpointer.metrics["listeners"], 1)
    weight = col("listeners") * (col("plays") / col("artist_listeners") + prior_weight)
    candidates = (
        union_all(
            df.select("user_id", "song_id", weight.alias("weight"))
            for df in (artist_candidates, global_candidates)
        )
        .groupBy("user_id", "song_id")
        .agg(F.max("weight").alias("weight"))
        .join(user_songs, ["user_id", "song_id"], "left_anti")
    )
    recommendations = top_k(
        candidates, ["user_id"], [desc("weight"), "song_id"], picks, "pick_rank"
    ).join(users, "user_id")
    score = col("weight") / (col("plays") + prior_plays)
    return recommendations.select(
        pseudonymize_user_id(salt), "pick_rank", "song_id", score.alias("score")
    )


def _aggregate_plays(user_songs: DataFrame, *keys: str) -> DataFrame:
    return user_songs.groupBy(*keys).agg(
        total("plays").alias("plays"), count("*").alias("heard")
    )


def _rank_songs(user_songs: DataFrame) -> DataFrame:
    """Rank songs by listener count, both globally and within each artist."""
    songs = user_songs.groupBy("song_id").agg(
        F.min("artist").alias("artist"), count("*").alias("listeners")
    )
    songs = materialize(songs, "songs")
    totals = with_group_aggregate(
        songs, ["artist"], ["song_id"], "artist_listeners", F.sum, "listeners"
    )
    global_ranks = with_rank(songs, [], "listeners", "song_id", "place").select(
        "song_id", "place"
    )
    artist_ranks = with_rank(
        songs, ["artist"], "listeners", "song_id", "artist_place"
    ).select("song_id", "artist_place")
    return materialize(
        totals.join(global_ranks, "song_id").join(artist_ranks, "song_id"), "charts"
    )


def _explode_ranks(
    df: DataFrame, max_rank: Column, rank_col: str, block_size: int = 1000
) -> DataFrame:
    """Explode each row into ranks 1 to `max_rank`, in blocks to avoid huge arrays for heavy listeners."""
    block_starts = df.withColumn(
        "_first", explode(sequence(lit(1), max_rank, lit(block_size)))
    )
    return block_starts.withColumn(
        rank_col,
        explode(sequence("_first", least(col("_first") + (block_size - 1), max_rank))),
    )
