"""Listening analytics over the staged event log.

Each function takes the staged log (``listen_events`` columns) and returns a DataFrame; the
``run_*`` functions read it from a folder of tables. Plays are log rows that pass
``encore.functions.is_play``; start times are whole UTC seconds (``timestamp_ntz``).

Distinct counts and per-key orderings are written so that no key's rows meet in one task:
aggregates combine map-side, and ordered per-listener logic runs per (listener, hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import (
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    is_play,
    iso_week_year,
    state_codes,
    week_monday,
    weekday_sunday0,
)
from encore.functions.time import epoch_ms_to_unit
from encore.llm.storage import written
from encore.operators.sequences import gap_runs, previous_in_order
from encore.session import read_table

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
VISIT_GAP_MS = 1_800_000


def plays_of(events: DataFrame) -> DataFrame:
    """Plays with ``start_time`` and ``day`` added, original columns kept."""
    return (
        events.filter(is_play())
        .withColumn("start_time", epoch_ms_to_second("ts"))
        .withColumn("day", F.to_date("start_time"))
    )


def _distinct_users(cond=None):
    user = F.col("userId") if cond is None else F.when(cond, F.col("userId"))
    return F.count_distinct(user)


def plays_per_hour(events: DataFrame) -> DataFrame:
    """Plays, listeners, paid plays and seconds listened per clock hour with plays."""
    return (
        plays_of(events)
        .groupBy(epoch_ms_to_unit("ts", 3600).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            _distinct_users().alias("listeners"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
            F.sum("length").alias("seconds"),
        )
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct listeners per day, all and paying, with the day's plays."""
    return plays_of(events).groupBy("day").agg(
        _distinct_users().alias("active_users"),
        _distinct_users(F.col("level") == "paid").alias("paid_users"),
        F.count(F.lit(1)).alias("plays"),
    )


def plays_by_level_daily(events: DataFrame) -> DataFrame:
    """Daily plays, listeners and seconds per subscription level at play time (verbatim)."""
    return plays_of(events).groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        _distinct_users().alias("listeners"),
        F.sum("length").alias("seconds"),
    )


def top_songs(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played songs (title and artist; NULL is a value like others) with ties
    at the edge included.

    ``rank`` is 1 plus the number of songs with more plays. It is found from the ``k``
    greatest distinct play counts, of which a song of the first ``k`` ranks has one, so any
    number of tied songs stays spread over the tasks.
    """
    counts = (
        plays_of(events)
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"), _distinct_users().alias("listeners"))
    )
    greatest = (
        counts.groupBy("plays").agg(F.count(F.lit(1)).alias("songs")).orderBy(F.desc("plays")).limit(k)
    )
    above = Window.orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = greatest.select(
        (F.coalesce(F.sum("songs").over(above), F.lit(0)) + 1).cast("int").alias("rank"), "plays"
    ).filter(F.col("rank") <= k)
    return counts.join(ranks, "plays").select("rank", "song", "artist", "plays", "listeners")


def top_artists_by_week(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played artists of each ISO week, ties kept.

    Weeks are named by ISO week-numbering year and week. The rank filter lets Spark keep only
    the top rows of each week before the shuffle.
    """
    counts = (
        plays_of(events)
        .select(
            iso_week_year("start_time").alias("iso_year"),
            F.weekofyear("start_time").alias("iso_week"),
            "artist",
        )
        .groupBy("iso_year", "iso_week", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    w = Window.partitionBy("iso_year", "iso_week").orderBy(F.col("plays").desc())
    return (
        counts.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("iso_year", "iso_week", "rank", "artist", "plays")
    )


def user_listening_summary(events: DataFrame) -> DataFrame:
    """Per listener: plays, sessions, distinct songs, seconds listened, first and last play,
    and the level on their latest play.

    Sessions and songs are counted apart, each from its own distinct rows: two distinct counts in one
    aggregation would hold every play three times.
    """
    plays = plays_of(events).filter(F.col("userId").isNotNull()).withColumnRenamed("userId", "user_id")
    sessions = plays.groupBy("user_id", "sessionId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("seconds"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        F.max(F.struct("ts", "sessionId", "itemInSession", "level")).alias("latest"),
    )
    listeners = sessions.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.count("sessionId").alias("sessions"),
        F.sum("seconds").alias("seconds"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.max("latest")["level"].alias("last_level"),
    )
    songs = plays.select("user_id", "song", "artist").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("songs"))
    return listeners.join(songs, "user_id").select(
        "user_id", "plays", "sessions", "songs", "seconds", "first_play", "last_play", "last_level"
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per session with plays: listener, start, end, plays, seconds and distinct songs."""
    return plays_of(events).groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("userId").alias("user_id"),
        F.min("start_time").alias("session_start"),
        F.max("start_time").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("seconds"),
        F.count_distinct(F.struct("song", "artist")).alias("songs"),
    )


def level_changes(events: DataFrame) -> DataFrame:
    """Every change of a listener's level between consecutive events (any page or auth).

    Events are ordered by ts, sessionId, itemInSession and level; a change is a pair of
    consecutive events whose levels differ. Runs per (listener, hour) with the hour boundary
    carried by a per-hour summary, so a very active listener does not land in one task.
    """
    rows = events.filter(F.col("userId").isNotNull() & F.col("level").isNotNull()).select(
        "userId", "ts", "sessionId", "itemInSession", "level",
        F.floor(F.col("ts") / F.lit(HOUR_MS)).alias("_hour"),
    )
    with_prev = previous_in_order(
        rows, ["userId"], ["ts", "sessionId", "itemInSession", "level"], "_hour", ["level"]
    )
    return with_prev.filter(
        F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))
    ).select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_second("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def weekday_hour_plays(events: DataFrame) -> DataFrame:
    """Listening pattern by weekday (Sunday = 0) and hour of day: plays, listeners, the number
    of dates with plays in that hour, and the average plays on such a date."""
    plays = plays_of(events).select(
        weekday_sunday0("start_time").cast("int").alias("weekday"),
        F.hour("start_time").alias("hour"),
        "day",
        "userId",
    )
    return (
        plays.groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            _distinct_users().alias("listeners"),
            F.count_distinct("day").alias("days"),
        )
        .withColumn("avg_plays", F.col("plays") / F.col("days"))
    )


def location_plays(events: DataFrame) -> DataFrame:
    """Plays and listeners per state code of the listener's location; a play counts once
    for each distinct code of its location."""
    return (
        plays_of(events)
        .select(F.explode(state_codes("location")).alias("state"), "userId")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("plays"), _distinct_users().alias("listeners"))
    )


# The subscription and cancellation pages counted by the funnel.
FUNNEL_PAGES = [
    "Upgrade", "Submit Upgrade", "Downgrade", "Submit Downgrade", "Cancel",
    "Cancellation Confirmation",
]


def page_funnel_daily(events: DataFrame) -> DataFrame:
    """Daily events and distinct users per subscription or cancellation page, any auth."""
    return (
        events.filter(F.col("page").isin(FUNNEL_PAGES))
        .groupBy(F.to_date(epoch_ms_to_second("ts")).alias("day"), "page")
        .agg(F.count(F.lit(1)).alias("events"), _distinct_users().alias("users"))
    )


CANCELLED_PAGE = "Cancellation Confirmation"


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners who confirmed a cancellation: when (first confirmation, ms kept), at which
    level, when they registered, their plays before it and their distinct active days."""
    first = (
        events.filter((F.col("page") == CANCELLED_PAGE) & F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.min(F.struct("ts", "sessionId", "itemInSession", "level", "registration")).alias("c"))
        .select(
            "userId",
            F.col("c.ts").alias("churn_ts"),
            F.col("c.level").alias("level_at_churn"),
            F.col("c.registration").alias("registration"),
        )
    )
    user_rows = events.filter(F.col("userId").isNotNull()).select(
        "userId", "ts", is_play().alias("_play")
    )
    per_user = (
        user_rows.join(first.select("userId", "churn_ts"), "userId")
        .groupBy("userId")
        .agg(
            F.count_if(F.coalesce(F.col("_play"), F.lit(False)) & (F.col("ts") < F.col("churn_ts")))
            .alias("plays_before"),
            F.count_distinct(F.to_date(epoch_ms_to_second("ts"))).alias("active_days"),
        )
    )
    return first.join(per_user, "userId").select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("churn_ts").alias("churned_at"),
        "level_at_churn",
        epoch_ms_to_timestamp(F.col("registration").cast("long")).alias("registered_at"),
        "plays_before",
        "active_days",
    )


def repeat_listens(events: DataFrame, min_plays: int = 3) -> DataFrame:
    """(listener, song, artist) played at least ``min_plays`` times, first and last play."""
    return (
        plays_of(events)
        .filter(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), "song", "artist")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
        .filter(F.col("plays") >= min_plays)
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Weekly retention: listeners by the Monday of their first play's week, counted in each
    later week (k = 0, 1, ...) in which they play."""
    weeks = (
        plays_of(events)
        .filter(F.col("userId").isNotNull())
        .select("userId", week_monday("start_time").alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "userId").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("week_offset"),
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "users", "cohort_size"
    )


def rolling_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Distinct listeners per date and over the trailing ``days`` dates, for every date from
    the first to the last play date (dates without plays included).

    Each distinct (listener, date) is spread to the ``days`` dates whose window holds it, so
    the trailing count is a plain distinct count per date, without a sliding window.
    """
    plays = plays_of(events)
    user_days = plays.filter(F.col("userId").isNotNull()).select("userId", "day").distinct()
    daily = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("users_1d"))
    spread = user_days.select(
        "userId", F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day")
    ).distinct()
    trailing = spread.groupBy("day").agg(F.count(F.lit(1)).alias("users_7d"))
    span = plays.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    dates = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (
        dates.join(daily, "day", "left")
        .join(trailing, "day", "left")
        .select(
            "day",
            F.coalesce("users_1d", F.lit(0)).cast("long").alias("users_1d"),
            F.coalesce("users_7d", F.lit(0)).cast("long").alias("users_7d"),
        )
    )


def sessionize_by_gap(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Listening visits rebuilt by inactivity: a listener's plays at most ``gap_ms`` apart (by
    ts) form one visit, across session ids."""
    plays = plays_of(events).filter(F.col("userId").isNotNull()).select(
        "userId", "ts", "start_time", "sessionId"
    )
    numbered = gap_runs(plays, "userId", "ts", gap_ms, bucket_width=HOUR_MS, name="visit")
    return numbered.groupBy(F.col("userId").alias("user_id"), "visit").agg(
        F.min("start_time").alias("visit_start"),
        F.max("start_time").alias("visit_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
    ).drop("visit")


def _changes(plays: DataFrame) -> DataFrame:
    """(at, change, starts): a play adds one at its start and takes one away at its end. A play whose end
    is beyond the range of times has none. Midnight is a moment of every day with plays, for those that
    began before it."""

    def moment(at: Column, change: int, starts: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))

    moments = F.array(moment(F.col("ts"), 1, 1), moment(F.try_add("ts", "ms"), -1, 0), moment(_start("ts", DAY_MS), 0, 0))
    return plays.select(F.inline(moments)).filter(F.col("at").isNotNull())


def _start(at: str, length: int) -> Column:
    """The start of the interval of ``length`` milliseconds that a time lies in."""
    return F.col(at) - F.pmod(F.col(at), F.lit(length))


def _busiest_seconds(changes: DataFrame) -> DataFrame:
    """(second, before): the seconds in which a day's peak may lie, and the plays going on before each.

    A second can't exceed what goes on before it plus the plays that start in it, and what goes on at
    the end of any second is reached on that day. The sums run per clock hour; what plays on into an
    hour comes from a summary of one row per hour.
    """
    seconds = changes.groupBy(_start("at", 1000).alias("second")).agg(
        F.sum("change").alias("change"), F.sum("starts").alias("starts")
    ).withColumn("hour", _start("second", HOUR_MS))
    hours = seconds.groupBy("hour").agg(F.sum("change").alias("change"))
    earlier = hours.select("hour", (F.sum("change").over(Window.orderBy("hour")) - F.col("change")).alias("earlier"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    levels = seconds.withColumn("within", within).join(earlier, "hour").select(
        "second",
        "starts",
        _start("second", DAY_MS).alias("day"),
        (F.col("earlier") + F.col("within")).alias("after"),
        (F.col("earlier") + F.col("within") - F.col("change")).alias("before"),
    )
    levels = written(levels, "playing-by-second")
    reached = levels.groupBy("day").agg(F.max("after").alias("reached"), F.sum("starts").alias("day_starts"))
    may_peak = (F.col("before") + F.col("starts") >= F.col("reached")) & (F.col("day_starts") > 0)
    # Only a start raises the number, but a day may begin with its peak.
    rises = (F.col("starts") > 0) | (F.col("second") == F.col("day"))
    return levels.join(reached, "day").where(may_peak & rises).select("second", "before")


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """The greatest number of songs playing at one millisecond of each UTC date with plays, and
    the first such millisecond.

    The plays are summed per second first, which bounds a task's rows by the time that the log
    covers, whatever the number of plays. Milliseconds are then told apart only in the seconds in which
    a day's peak may lie.
    """
    changes = _changes(events.filter(is_play()).select("ts", F.ceil(F.col("length") * 1000).alias("ms")))
    busiest = written(_busiest_seconds(changes), "busiest-seconds")
    moments = (
        changes.withColumn("second", _start("at", 1000))
        .join(busiest, "second")
        .groupBy("second", "before", "at")
        .agg(F.sum("change").alias("change"))
    )
    within = F.sum("change").over(Window.partitionBy("second").orderBy("at"))
    playing = moments.select("at", (F.col("before") + within).alias("peak"))
    first_peak = F.max(F.struct("peak", (-F.col("at")).alias("minus_at"))).alias("p")
    return playing.groupBy(F.to_date(epoch_ms_to_timestamp("at")).alias("day")).agg(first_peak).select(
        "day", "p.peak", epoch_ms_to_timestamp(-F.col("p.minus_at")).alias("peak_at")
    )


# Runnable jobs over a folder of staged tables -------------------------------------------


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listen_events")


def run_plays_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_per_hour(_log(spark, source_dir))


def run_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_active_users(_log(spark, source_dir))


def run_plays_by_level_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_by_level_daily(_log(spark, source_dir))


def run_top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_songs(_log(spark, source_dir))


def run_top_artists_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_artists_by_week(_log(spark, source_dir))


def run_user_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_listening_summary(_log(spark, source_dir))


def run_session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_summary(_log(spark, source_dir))


def run_level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_changes(_log(spark, source_dir))


def run_weekday_hour_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_hour_plays(_log(spark, source_dir))


def run_location_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return location_plays(_log(spark, source_dir))


def run_page_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_funnel_daily(_log(spark, source_dir))


def run_churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return churned_users(_log(spark, source_dir))


def run_repeat_listens(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_listens(_log(spark, source_dir))


def run_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_cohorts(_log(spark, source_dir))


def run_rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_active_users(_log(spark, source_dir))


def run_sessionize_by_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessionize_by_gap(_log(spark, source_dir))



def run_peak_concurrent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_concurrent_plays(_log(spark, source_dir))
