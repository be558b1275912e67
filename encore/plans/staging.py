"""Staging jobs: raw JSON deliveries into the typed ``staging_events`` and
``staging_songs`` tables, with bad input quarantined, plus the whole hourly refresh.

Deliveries come as rows: ``(path, line_no, line)`` per log line and ``(path, body)`` per
catalog file, read from folders by ``encore.sources.files`` or given as tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import epoch_ms_to_second, is_play
from encore.plans.quality import STANDARD_CHECKS, run_checks
from encore.plans.star import build_star
from encore.plans.loads import load_star
from encore.session import job_dir, read_table
from encore.sources.files import below_prefix, read_log_lines, read_song_files
from encore.sources.json_records import is_blank, parse_records
from encore.tables import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS, TableSpec
from encore.warehouse import LoadResult, Warehouse

log = logging.getLogger(__name__)

# Default catalog subset: the files below this folder.
DEFAULT_SONG_PREFIX = "song_data/A/A"


def parse_log_lines(lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Non-blank log lines parsed into the staging columns, with ``path``, ``line_no`` and
    ``reason`` (NULL for a good line). ``paths``: a JSONPaths list, one path per column in
    column order, instead of matching keys to column names."""
    return parse_records(
        lines.filter(~is_blank("line")), "line", STAGING_EVENTS, keep=["path", "line_no"],
        paths=paths,
    )


def column_jsonpaths(columns: list[str]) -> list[str]:
    """The JSONPaths document that reads each column from the top-level key of its name."""
    return [f"$['{c}']" for c in columns]


def parse_song_files(files: DataFrame) -> DataFrame:
    """Catalog files parsed into the staging columns, with ``path`` and ``reason``."""
    return parse_records(files, "body", STAGING_SONGS, keep=["path"])


def _stage(wh: Warehouse, spec: TableSpec, parsed: DataFrame, keys: list[str], strict: bool = False) -> tuple[int, int]:
    """Write parsed records once, good and bad ones apart; the folder of the good ones becomes
    the table, and the bad ones go to ``<table>_quarantine``. With ``strict`` any bad record
    leaves the table as it was. Returns the numbers of good and bad records."""
    folder = wh.write_aside(spec.name, parsed.withColumn("good", F.col("reason").isNull().cast("int")), "good")
    counts = wh.read_folder(folder).agg(F.count_if(F.col("good") == 1), F.count_if(F.col("good") == 0)).first()
    good, bad = counts
    columns = [*keys, "reason", "bad_column"]
    rejected = wh.read_folder(f"{folder}/good=0") if bad else parsed.limit(0)
    wh.write_table(f"{spec.name}_quarantine", rejected.select(*columns))
    if not (strict and bad):
        wh.publish(spec.name, [f"{folder}/good=1"] if good else [])
    return good, bad


def stage_log(wh: Warehouse, lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Replace ``staging_events`` with the good lines and ``staging_events_quarantine`` with
    the bad ones (path, line_no, reason, bad_column). Returns the staged table. ``paths`` loads
    through a JSONPaths list instead of by key names."""
    _stage(wh, STAGING_EVENTS, parse_log_lines(lines, paths), ["path", "line_no"])
    return wh.read(STAGING_EVENTS)


def stage_songs(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Replace ``staging_songs`` with the good files and ``staging_songs_quarantine`` with
    the bad ones (path, reason, bad_column). Returns the staged table."""
    _stage(wh, STAGING_SONGS, parse_song_files(files), ["path"])
    return wh.read(STAGING_SONGS)


def stage_log_strict(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """All-or-nothing staging: any bad line fails the load and leaves ``staging_events`` as
    it was. Returns one row: lines, bad_lines, staged_rows, loaded."""
    good, bad = _stage(wh, STAGING_EVENTS, parse_log_lines(lines), ["path", "line_no"], strict=True)
    if bad:
        log.error("log load failed: %d of %d lines are bad; staging_events unchanged", bad, good + bad)
    return wh.spark.createDataFrame(
        [(good + bad, bad, 0 if bad else good, not bad)],
        "lines bigint, bad_lines bigint, staged_rows bigint, loaded boolean",
    )


def log_line_problems(lines: DataFrame) -> DataFrame:
    """Every log line that cannot be staged, with the reason and the first failing column."""
    bad = parse_log_lines(lines).filter(F.col("reason").isNotNull())
    return bad.select("path", "line_no", "reason", F.col("bad_column").alias("column"))


def song_file_problems(files: DataFrame) -> DataFrame:
    """Every catalog file that cannot be staged, with the reason and the first failing column."""
    bad = parse_song_files(files).filter(F.col("reason").isNotNull())
    return bad.select("path", "reason", F.col("bad_column").alias("column"))


def file_ingest_stats(lines: DataFrame) -> DataFrame:
    """Per log file: lines, blank and bad lines, staged rows, plays, the ts range of staged
    rows and the staged rows dated before the delivery day in the file name."""
    marked = lines.withColumn("_blank", is_blank("line"))
    parsed = parse_records(
        marked.filter(~F.col("_blank")), "line", STAGING_EVENTS, keep=["path"]
    )
    # NULL for a path without a date: then no line counts as late.
    delivery_day = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    good = F.col("reason").isNull()
    staged = parsed.groupBy("path").agg(
        F.count_if(~good).alias("bad_lines"),
        F.count_if(good).alias("staged_rows"),
        F.count_if(good & F.coalesce(is_play(), F.lit(False))).alias("plays"),
        F.min(F.when(good, F.col("ts"))).alias("min_ts"),
        F.max(F.when(good, F.col("ts"))).alias("max_ts"),
        F.count_if(good & (F.to_date(epoch_ms_to_second("ts")) < delivery_day)).alias("late_lines"),
    )
    totals = marked.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_blank").alias("blank_lines")
    )
    return totals.join(staged, "path", "left").select(
        "path",
        "lines",
        "blank_lines",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("bad_lines", "staged_rows", "plays")],
        "min_ts",
        "max_ts",
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
    )


def _refresh(wh: Warehouse, lines: DataFrame, files: DataFrame) -> dict[str, LoadResult]:
    """Stage both deliveries, load the star built from them and run the check suite."""
    events = stage_log(wh, lines)
    catalog = stage_songs(wh, files)
    results = load_star(wh, build_star(events, catalog))
    for name, result in results.items():
        log.info("%s: loaded=%s rows=%d violations=%s", name, result.loaded,
                 result.batch_rows, result.violations)
    # The checks read the fact as built, from its written batch.
    report, failure = run_checks(wh.spark, STANDARD_CHECKS, {"songplays": results["songplays"].batch})
    if failure is not None:
        raise failure
    return results


def refresh_star(wh: Warehouse, lines: DataFrame, files: DataFrame) -> DataFrame:
    """The whole hourly job: stage both deliveries, build the star from the staged rows,
    replace the five star tables (each validated first; a rejected table keeps its rows),
    run the check suite, and return the songplays fact computed over the staged tables.

    Rerunning over the same files gives the same tables and rows.
    """
    return _refresh(wh, lines, files)["songplays"].batch


def refresh_star_from_folders(wh: Warehouse, log_folder: str, song_folder: str) -> DataFrame:
    """``refresh_star`` over the JSON files below two folders, at any depth. Returns what each of
    the seven tables got: table_name, built_rows, loaded, table_rows."""
    results = _refresh(wh, read_log_lines(wh.spark, log_folder), read_song_files(wh.spark, song_folder))
    rows = []
    for spec in ALL_TABLES:
        held = wh.read(spec).count()
        star_load = results.get(spec.name)
        built, loaded = (star_load.batch_rows, star_load.loaded) if star_load else (held, True)
        rows.append((spec.name, built, loaded, held))
    return wh.spark.createDataFrame(
        rows, "table_name string, built_rows bigint, loaded boolean, table_rows bigint"
    )


# Runnable jobs over a folder holding the raw deliveries as tables -----------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "log_files").select("path", "line_no", "line")


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "song_files").select("path", "body")


def run_stage_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, job_dir(spark, "stage_log_files", source_dir))
    return stage_log(wh, _lines(spark, source_dir))


def run_stage_log_jsonpaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the log through a JSONPaths document (path i fills column i), here the one
    naming each column's key, which must give the same rows as loading by key names."""
    wh = Warehouse(spark, job_dir(spark, "stage_log_jsonpaths", source_dir))
    return stage_log(wh, _lines(spark, source_dir), column_jsonpaths(STAGING_EVENTS.columns))


def run_stage_log_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, job_dir(spark, "stage_log_strict", source_dir))
    return stage_log_strict(wh, _lines(spark, source_dir))


def run_stage_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, job_dir(spark, "stage_song_files", source_dir))
    return stage_songs(wh, _files(spark, source_dir))


def run_stage_song_prefix(
    spark: SparkSession, source_dir: str, prefix: str = DEFAULT_SONG_PREFIX
) -> DataFrame:
    wh = Warehouse(spark, job_dir(spark, "stage_song_prefix", source_dir))
    return stage_songs(wh, below_prefix(_files(spark, source_dir), prefix))


def run_validate_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_line_problems(_lines(spark, source_dir))


def run_validate_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_file_problems(_files(spark, source_dir))


def run_file_ingest_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_ingest_stats(_lines(spark, source_dir))


def run_refresh_star(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, job_dir(spark, "refresh_star", source_dir))
    return refresh_star(wh, _lines(spark, source_dir), _files(spark, source_dir))


def run_refresh_star_from_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly job over raw JSON files: ``source_dir`` holds the folders ``log_data`` and
    ``song_data``."""
    wh = Warehouse(spark, job_dir(spark, "refresh_star_from_folders", source_dir))
    return refresh_star_from_folders(wh, f"{source_dir}/log_data", f"{source_dir}/song_data")
