"""Churn and upgrade propensity scores for the week following a cutoff.

User features are snapshotted at the cutoff and at weekly intervals before it. A logistic regression is
trained on the earlier snapshots, whose label windows end by the cutoff, and scores the latest snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    max_by,
    sequence,
    signum,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tunelake.functions.clock import DAY, MICROSECOND, timestamp_literal
from tunelake.functions.events import is_error, is_play, is_on_plan, all_not_null, total
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.deliveries import ARRIVAL_ORDER, get_latest_deliveries
from tunelake.session import IterationCheckpointer

TRAINING_WEEKS = 2


def predict_churn(page_views: DataFrame, cutoff: datetime, salt: str) -> DataFrame:
    """Return each existing user's probability of inactivity in the week after the cutoff, with the actual outcome."""
    users = build_user_snapshots(page_views, cutoff).withColumn(
        "label", col("views_next_week") == 0
    )
    return _fit_and_score(users).select(
        pseudonymize_user_id(salt),
        "past_views",
        col("label").alias("churned"),
        col("score").alias("churn_score"),
    )


def predict_upgrades(page_views: DataFrame, cutoff: datetime, salt: str) -> DataFrame:
    """Return each free user's probability of upgrading in the week after the cutoff, with the actual outcome."""
    users = (
        build_user_snapshots(page_views, cutoff)
        .filter("is_free")
        .withColumn("label", col("upgrades_next_week") > 0)
    )
    return _fit_and_score(users).select(
        pseudonymize_user_id(salt),
        col("label").alias("upgraded"),
        col("score").alias("upgrade_score"),
    )


def build_user_snapshots(
    page_views: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Build point-in-time `features` and next-week outcomes for each user and `weeks_back` from the cutoff."""
    day = col("day") + 7 * col("weeks_back")
    past_day = when(day < 0, day)

    def sum_metric(metric: str, in_window: Column = day < 0) -> Column:
        return total(when(in_window, col(metric)))

    tenure_days = -F.min(past_day)
    features = array(
        log(-F.max(past_day)),
        try_divide(count(past_day), tenure_days),
        log1p(count_if(day.between(-7, -1))),
        log1p(sum_metric("views", day.between(-7, -1))),
        log1p(try_divide(sum_metric("views"), tenure_days)),
        log1p(sum_metric("offers")),
        signum(sum_metric("upgrades")),
        signum(sum_metric("cancellations")),
        *(
            try_divide(sum_metric(metric), sum_metric("views"))
            for metric in ("songs", "paid", "errors")
        ),
    )
    return (
        _aggregate_user_days(page_views, cutoff)
        .withColumn("weeks_back", explode(sequence(lit(0), lit(training_weeks))))
        .groupBy("user_id", "weeks_back")
        .agg(
            features.alias("features"),
            sum_metric("views").alias("past_views"),
            max_by("is_free", past_day).alias("is_free"),
            sum_metric("views", day.between(0, 6)).alias("views_next_week"),
            sum_metric("upgrades", day.between(0, 6)).alias("upgrades_next_week"),
        )
        .filter(col("past_views") > 0)
    )


def _aggregate_user_days(page_views: DataFrame, cutoff: datetime) -> DataFrame:
    """Count events per user and `day` relative to the cutoff, and flag days the user ended on the free plan."""
    metric_conditions = {
        "views": lit(True),
        "songs": is_play(),
        "paid": is_on_plan("paid"),
        "errors": is_error(),
        "offers": col("page") == "Upgrade",
        "upgrades": col("page") == "Submit Upgrade",
        "cancellations": col("page") == "Cancellation Confirmation",
    }
    events = get_latest_deliveries(
        page_views, "user_id", "page", "level", "status"
    ).filter(all_not_null("user_id"))
    day = floor(
        (unix_micros("ingested_at") - unix_micros(timestamp_literal(cutoff)))
        / (DAY // MICROSECOND)
    )
    return events.groupBy("user_id", day.alias("day")).agg(
        max_by(is_on_plan("free"), struct(*ARRIVAL_ORDER)).alias("is_free"),
        *(
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )


def _fit_and_score(snapshots: DataFrame) -> DataFrame:
    """Add `score` to the cutoff snapshots. Fall back to the smoothed base rate if the training data lacks a class."""
    checkpointer = IterationCheckpointer(snapshots.sparkSession, "snapshots")
    is_training = col("weeks_back") > 0
    checkpointed = checkpointer.store(
        snapshots,
        examples=count_if(is_training),
        positives=count_if(is_training & col("label")),
    )
    num_examples = checkpointer.metrics["examples"]
    num_positives = checkpointer.metrics["positives"]
    if num_positives in (0, num_examples):
        return checkpointed.filter(~is_training).withColumn(
            "score", lit((num_positives + 1) / (num_examples + 2))
        )
    training = checkpointed.filter(is_training).select(
        array_to_vector("features"), col("label").cast("double")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(
        training.toDF("features", "label")
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        weight * col("features")[index] for index, weight in enumerate(weights)
    )
    return checkpointed.filter(~is_training).withColumn(
        "score", 1 / (1 + exp(-(log_odds + model.intercept)))
    )
