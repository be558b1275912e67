"""Loading jobs: the four load modes on the users table, the sorted fact write, the
deduplicated log, and caller-supplied SQL over the star.

The load-mode jobs split the log at a cut-off time: the users dimension (one row per user)
of plays before it is the table's old content, that of plays from it on is the new batch.
Rows breaking the users schema are left out of both and written to ``users_rejected``.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.screen import may_match
from encore.plans.star import build_star, log_and_catalog, users_dim
from encore.plans.quality import split_valid
from encore.session import job_dir, read_table, run_dir
from encore.tables import SONGPLAYS, STAGING_EVENTS, STAR, USERS, TableSpec
from encore.warehouse import LoadResult, Warehouse, insert_columns, write_sorted

log = logging.getLogger(__name__)

# 2020-12-21 00:00 UTC in epoch milliseconds: where the old users table ends.
USERS_CUTOFF_MS = 1_608_508_800_000


def users_old_and_batch(
    events: DataFrame, cutoff_ms: int = USERS_CUTOFF_MS, batch_from_ms: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(old, batch, rejected): one-row-per-user dimensions of plays before ``cutoff_ms``
    and of plays from ``batch_from_ms`` (default: the cut-off) on, valid rows only, and the
    rows left out with their problem."""
    start = cutoff_ms if batch_from_ms is None else batch_from_ms
    old_valid, old_bad = split_valid(users_dim(events.filter(F.col("ts") < cutoff_ms), "one"), USERS)
    new_valid, new_bad = split_valid(users_dim(events.filter(F.col("ts") >= start), "one"), USERS)
    rejected = old_bad.withColumn("part", F.lit("old")).unionByName(
        new_bad.withColumn("part", F.lit("batch"))
    )
    return old_valid, new_valid, rejected


def load_users_in_mode(
    wh: Warehouse, events: DataFrame, mode: str, cutoff_ms: int = USERS_CUTOFF_MS,
    batch_from_ms: int | None = None,
) -> DataFrame:
    """Fill ``users`` with the old rows, then load the batch in ``mode``; return the table."""
    old, batch, rejected = users_old_and_batch(events, cutoff_ms, batch_from_ms)
    left_out = wh.write_table("users_rejected", rejected)
    log.info("users rows left out of the load: %d", left_out.count())
    wh.load_or_raise(USERS, old, "replace")
    result = wh.load_or_raise(USERS, batch, mode, key=["user_id"])
    log.info("users load: %s", result)
    return wh.read(USERS)


def _load_job(spark: SparkSession, source_dir: str, mode: str) -> DataFrame:
    wh = Warehouse(spark, job_dir(spark, f"load_{mode}", source_dir))
    return load_users_in_mode(wh, read_table(spark, source_dir, "listen_events"), mode)


def run_load_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_job(spark, source_dir, "replace")


def run_load_replace_if_nonempty(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_job(spark, source_dir, "replace_if_nonempty")


def run_load_append(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_job(spark, source_dir, "append")


def run_load_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_job(spark, source_dir, "upsert")


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """Per data file of a Parquet table: rows and the least and greatest ``column`` value."""
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    )


def run_write_sorted_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the songplays fact sorted by start_time and report each file's time range.

    The fact is written without the NOT NULL check (plays with unknown songs would reject
    it), to show the layout: files cover disjoint start_time ranges, so a time filter reads
    only the files whose range overlaps it.
    """
    events, catalog = log_and_catalog(spark, source_dir)
    wh = Warehouse(spark, job_dir(spark, "write_sorted_songplays", source_dir))
    fact = build_star(events, catalog).songplays
    wh.write_table("songplays", write_sorted(fact, SONGPLAYS))
    return file_ranges(wh.read(SONGPLAYS), "start_time").select(
        "rows",
        F.col("min_value").alias("min_start_time"), F.col("max_value").alias("max_start_time"),
    )


def may_repeat(rows: DataFrame) -> Column:
    """False only for rows that have no equal among ``rows``. Of every row just a 64-bit hash is moved."""
    row = F.xxhash64(*rows.columns)
    hashes = rows.groupBy(row.alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    return may_match(row, hashes.where("copies > 1"), F.col("row"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows of a wide table with few repeats: rows that are surely single stay where they
    lie, and only the others are shuffled."""
    repeats = may_repeat(rows)
    return rows.where(~repeats).unionByName(rows.where(repeats).distinct())


def run_dedupe_log_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the staged log without exact repeated rows as ``staging_events_dedup``."""
    wh = Warehouse(spark, job_dir(spark, "dedupe_log_events", source_dir))
    events = read_table(spark, source_dir, "listen_events")
    return wh.write_table("staging_events_dedup", distinct_rows(events.select(*STAGING_EVENTS.columns)))


def run_statement(
    spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None
) -> DataFrame:
    """Run caller-supplied SQL with ``tables`` registered as temporary views; the response
    (schema and row count) is logged and returned as a DataFrame."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(sql, args or {})
    log.info("statement %r returned schema %s", sql, result.schema.simpleString())
    return result


def load_query(
    wh: Warehouse, spec: TableSpec, sql: str, tables: dict[str, DataFrame],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace a table with the result of a query text, which fills ``columns`` (default: the
    table's own) by position, whatever its names. Rows breaking the table's schema are left out
    and written to ``<table>_rejected``; a wrong number of columns fails the load before
    anything is written. Returns the table."""
    rows = insert_columns(run_statement(wh.spark, sql, tables), spec, columns)
    valid, invalid = split_valid(rows, spec)
    rejected = wh.write_table(f"{spec.name}_rejected", invalid)
    log.info("rows left out of the load of %s: %d", spec.name, rejected.count())
    wh.load_or_raise(spec, valid, "replace")
    return wh.read(spec)


# The songplays fact as a loader states it: the columns fill those of the table in order.
SONGPLAYS_QUERY = """
SELECT session_id, songplay_id AS item_in_session, start_time, artist_id, song_id, user_id,
       level, location, user_agent
FROM built_songplays
"""
SONGPLAYS_COLUMNS = [
    "session_id", "songplay_id", "start_time", "artist_id", "song_id", "user_id", "level",
    "location", "user_agent",
]


def run_load_from_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the songplays table from a query text and a list of target columns."""
    events, catalog = log_and_catalog(spark, source_dir)
    wh = Warehouse(spark, job_dir(spark, "load_from_query", source_dir))
    built = {"built_songplays": build_star(events, catalog).songplays}
    loaded = load_query(wh, SONGPLAYS, SONGPLAYS_QUERY, built, SONGPLAYS_COLUMNS)
    return loaded.select(*SONGPLAYS_COLUMNS)


# An analyst statement over the star: plays and listeners per subscription level and hour.
STAR_LEVEL_HOURS_SQL = """
SELECT t.hour, f.level, COUNT(*) AS plays, COUNT(DISTINCT f.user_id) AS listeners
FROM songplays f JOIN time t ON f.start_time = t.start_time
GROUP BY t.hour, f.level
"""


def run_star_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star and run an analyst statement over its tables."""
    events, catalog = log_and_catalog(spark, source_dir)
    star = build_star(events, catalog)
    return run_statement(spark, STAR_LEVEL_HOURS_SQL, star.tables())


def load_star(wh: Warehouse, star) -> dict[str, LoadResult]:
    """Replace the five star tables, each validated first, in one step: readers see all new tables at
    once, and a rejected table keeps its rows. Returns their results."""
    tables = star.tables()
    return wh.replace_together({spec: tables[spec.name] for spec in STAR}, strict=False)


def publish_star(wh: Warehouse, star, batch_id: str | None = None) -> dict[str, LoadResult]:
    """As ``load_star``, but all or nothing: ids belong to one build, so if any table is rejected all
    five stay as they are."""
    tables = star.tables()
    return wh.replace_together({spec: tables[spec.name] for spec in STAR}, batch_id)


def is_clean(spec: TableSpec = STAGING_EVENTS) -> Column:
    """Whether a log row has every detail that the star requires, none of them over its width."""
    details = ("artist", "song", "userId", "firstName", "lastName", "gender", "level", "location", "userAgent")
    good = [F.col(c).isNotNull() for c in details]
    good += [F.octet_length(c) <= spec.width(c) for c in details if spec.width(c) is not None]
    return functools.reduce(Column.__and__, good)


def run_publish_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the star from the log as of 2020-12-21, from the whole log with its flawed rows, and from
    all clean rows; report what a reader finds in each table after each refresh: refresh, table_name,
    version (the refresh its rows come from) and rows."""
    events, catalog = log_and_catalog(spark, source_dir)
    wh = Warehouse(spark, run_dir(spark, "publish_star", source_dir))
    clean = events.filter(is_clean())
    found = []
    for number, log_rows in enumerate([clean.filter(F.col("ts") < USERS_CUTOFF_MS), events, clean], start=1):
        publish_star(wh, build_star(log_rows, catalog), str(number))
        tables, batches = wh.read_together(STAR), wh.batches_of(STAR)
        found += [
            tables[spec.name].agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(number).alias("refresh"),
                F.lit(spec.name).alias("table_name"),
                F.lit(int(batches.get(spec.name) or 0)).alias("version"),
                "rows",
            )
            for spec in STAR
        ]
    return functools.reduce(DataFrame.unionByName, found)
