"""Predictive jobs over the event log: who is likely to cancel, and how many plays to
expect in each hour of the next day.

Features are per-listener aggregates (one map-side combined pass over the log); the models
are Spark ML estimators, trained and applied on executors.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import epoch_ms_to_second, is_play
from encore.functions.time import epoch_ms_to_unit
from encore.session import job_dir, read_table

log = logging.getLogger(__name__)

CANCEL_PAGES = ["Cancel", "Cancellation Confirmation"]
CANCELLED_AUTH = "Cancelled"
DAY_MS = 86_400_000

# Pages whose share of a listener's actions describes their experience of the service.
SIGNAL_PAGES = [
    "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert", "Help",
    "Error", "Settings", "Save Settings", "Upgrade", "Submit Upgrade", "Downgrade",
    "Submit Downgrade", "Logout", "Home", "About",
]


def _feature_name(page: str) -> str:
    return "share_" + page.lower().replace(" ", "_")


FEATURES = [_feature_name(p) for p in SIGNAL_PAGES] + [
    "plays_per_session", "seconds_per_play", "sessions_per_day", "actions_per_day",
    "paid_share", "distinct_artist_share", "tenure_days_at_start", "log_actions",
]


def churn_features(events: DataFrame) -> DataFrame:
    """One row per listener with a play: ``user_id``, ``label`` (a cancellation was
    confirmed) and behaviour features from rows before the cancellation itself (the
    cancellation pages and rows of cancelled accounts are left out)."""
    users = events.filter(F.col("userId").isNotNull())
    labels = users.groupBy("userId").agg(
        F.max((F.col("page") == "Cancellation Confirmation").cast("int")).alias("_churned"),
        F.max(F.coalesce(is_play(), F.lit(False)).cast("int")).alias("_played"),
    )
    behaviour = users.filter(
        ~F.col("page").isin(CANCEL_PAGES) & (F.col("auth") != CANCELLED_AUTH)
    )
    plays = F.coalesce(is_play(), F.lit(False))
    per_user = behaviour.groupBy("userId").agg(
        F.count(F.lit(1)).alias("_actions"),
        F.count_if(plays).alias("_plays"),
        F.sum(F.when(plays, F.col("length"))).alias("_seconds"),
        F.count_distinct("sessionId").alias("_sessions"),
        F.count_distinct(F.to_date(epoch_ms_to_second("ts"))).alias("_days"),
        F.count_distinct(F.when(plays, F.col("artist"))).alias("_artists"),
        F.count_if(F.col("level") == "paid").alias("_paid"),
        F.min("ts").alias("_first_ts"),
        F.max("registration").alias("_registration"),
        *[F.count_if(F.col("page") == p).alias(f"_n{i}") for i, p in enumerate(SIGNAL_PAGES)],
    )
    actions = F.greatest(F.col("_actions"), F.lit(1))
    play_count = F.greatest(F.col("_plays"), F.lit(1))
    features = per_user.select(
        "userId",
        *[(F.col(f"_n{i}") / actions).alias(_feature_name(p)) for i, p in enumerate(SIGNAL_PAGES)],
        (F.col("_plays") / F.greatest("_sessions", F.lit(1))).alias("plays_per_session"),
        (F.coalesce("_seconds", F.lit(0.0)) / play_count).alias("seconds_per_play"),
        (F.col("_sessions") / F.greatest("_days", F.lit(1))).alias("sessions_per_day"),
        (F.col("_actions") / F.greatest("_days", F.lit(1))).alias("actions_per_day"),
        (F.col("_paid") / actions).alias("paid_share"),
        (F.col("_artists") / play_count).alias("distinct_artist_share"),
        F.coalesce((F.col("_first_ts") - F.col("_registration")) / F.lit(DAY_MS), F.lit(0.0))
        .alias("tenure_days_at_start"),
        F.log1p("_actions").alias("log_actions"),
    )
    return (
        labels.filter(F.col("_played") == 1)
        .join(features, "userId", "left")
        .select(
            F.col("userId").alias("user_id"),
            (F.col("_churned") == 1).alias("label"),
            *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        )
    )


def churn_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(
                featuresCol="features", labelCol="target", regParam=0.01,
                elasticNetParam=0.0, maxIter=100,
            ),
        ]
    )


def train_churn_model(features: DataFrame) -> PipelineModel:
    """Fit on listeners whose user_id % 5 <> 0; the others are held out."""
    train = features.filter(F.col("user_id") % 5 != 0).withColumn(
        "target", F.col("label").cast("double")
    )
    return churn_pipeline().fit(train)


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(user_id, label, churn_score)`` with the model's probability of cancelling."""
    scored = model.transform(features.withColumn("target", F.col("label").cast("double")))
    return scored.select(
        "user_id", "label", vector_to_array("probability")[1].alias("churn_score")
    )


def run_churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, write the model and the scores of every listener; return the scores."""
    out = job_dir(spark, "churn_prediction", source_dir)
    features = churn_features(read_table(spark, source_dir, "listen_events"))
    features.write.mode("overwrite").parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    train_churn_model(features).write().overwrite().save(f"{out}/model")
    # Score with the model as written: a loaded model carries no training summary, whose
    # reference to the session would otherwise travel with every scoring task.
    model = PipelineModel.load(f"{out}/model")
    churn_scores(model, features).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# Forecast --------------------------------------------------------------------------------

def hourly_plays(events: DataFrame) -> DataFrame:
    """Plays per clock hour from the first to the last hour of the log, hours without plays
    as 0: ``(hour, day, hour_of_day, plays)``."""
    hour = epoch_ms_to_unit("ts", 3600)
    counts = events.groupBy(hour.alias("hour")).agg(
        F.count_if(F.coalesce(is_play(), F.lit(False))).alias("plays")
    )
    span = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour",
        F.to_date("hour").alias("day"),
        F.hour("hour").alias("hour_of_day"),
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
    )


def forecast_next_day(hourly: DataFrame) -> DataFrame:
    """Plays expected in each hour of the day after the last one.

    Every hour of the log counts, however quiet; a first or last day that the log covers in part
    counts with the hours it covers. The forecast for hour h is the mean of all hours h, scaled by
    the target weekday: its plays over those that the hourly means expect of the same hours.
    Returns ``(hour, forecast_plays, history_mean, weekday_factor)``.
    """
    target = F.date_add(hourly.agg(F.max("day")).scalar(), 1)
    history = hourly.groupBy("hour_of_day").agg(F.avg("plays").alias("history_mean"))
    same_weekday = hourly.filter(F.dayofweek("day") == F.dayofweek(target)).join(history, "hour_of_day")
    factor = F.coalesce(
        same_weekday.agg(F.try_divide(F.sum("plays"), F.sum("history_mean"))).scalar(), F.lit(1.0)
    )
    return history.select(
        F.timestamp_add("HOUR", F.col("hour_of_day"), target.cast("timestamp_ntz")).alias("hour"),
        (F.col("history_mean") * factor).alias("forecast_plays"),
        "history_mean",
        factor.alias("weekday_factor"),
    )


def run_play_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_next_day(hourly_plays(read_table(spark, source_dir, "listen_events")))


__all__ = [
    "churn_features",
    "churn_scores",
    "forecast_next_day",
    "hourly_plays",
    "run_churn_prediction",
    "run_play_volume_forecast",
    "train_churn_model",
]
