"""Behavioural user segmentation using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, count_if, lit, log

from tunelake.functions.clock import utc_day
from tunelake.functions.events import is_play, is_on_plan, all_not_null
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.deliveries import get_latest_deliveries
from tunelake.session import IterationCheckpointer

NUM_SEGMENTS = 5


def cluster_listeners(
    page_views: DataFrame, salt: str, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Cluster users by page views, active days, song share and paid share.

    Counts are log-transformed so that a shared account doesn't form its own cluster on volume alone.
    All four features are standardised to have equal weight.
    """
    checkpointer = IterationCheckpointer(page_views.sparkSession, "habits")
    users = checkpointer.store(
        _build_usage_features(page_views, salt), users=count("*")
    )
    if not checkpointer.metrics["users"]:
        return users.withColumn("segment", lit(0))
    raw_features = array(
        log("page_views"), log("active_days"), "song_share", "paid_share"
    )
    vectors = users.withColumn("raw", array_to_vector(raw_features))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    # Spark's k-means fails when all points are the same.
    if not scaler.std.numNonzeros():
        return users.withColumn("segment", lit(0))
    scaled = scaler.transform(vectors)
    model = KMeans(
        k=num_segments, predictionCol="segment", seed=seed, maxIter=30, tol=0.01
    ).fit(scaled)
    return model.transform(scaled).select(*users.columns, "segment")


def _build_usage_features(page_views: DataFrame, salt: str) -> DataFrame:
    events = get_latest_deliveries(
        page_views,
        "user_id",
        is_play().alias("is_play"),
        is_on_plan("paid").alias("is_paid"),
    )
    return (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            pseudonymize_user_id(salt),
            count("*").alias("page_views"),
            count_distinct(utc_day("ingested_at")).cast("int").alias("active_days"),
            (count_if("is_play") / count("*")).alias("song_share"),
            (count_if("is_paid") / count("*")).alias("paid_share"),
        )
        .drop("user_id")
    )
