"""Erasing listeners who left: from the raw log, the staged log and the star.

Erasing them from the tables alone would not last, as the next refresh stages the raw log again. So
the log's lines go too, and with them every bad line, which may hold anyone's data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.staging import stage_log, stage_songs
from encore.plans.star import build_star
from encore.session import read_table, run_dir
from encore.sources.json_records import is_blank, parse_records
from encore.tables import SONGPLAYS, STAGING_EVENTS, STAR, USERS
from encore.warehouse import Change, Warehouse

#: The raw log as a table: path, line_no, line.
LOG_FILES = "log_files"
QUARANTINE = f"{STAGING_EVENTS.name}_quarantine"


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """(userId) of each listener who confirmed a cancellation."""
    gone = events.where((F.col("page") == "Cancellation Confirmation") & F.col("userId").isNotNull())
    return gone.select("userId").distinct()


def erase_listeners(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Erase cancelled listeners from the log ``lines`` and from the warehouse.

    The lines that stay become the table ``log_files``, from which later refreshes are to stage.
    Blank lines and rows without a listener stay. The staged log, users and songplays lose the rows of
    these listeners, the quarantine of bad lines is emptied, and all switch together; ids and other
    tables stay as they are. A second run over ``log_files`` erases nothing.

    Old versions of the tables still hold the data until their folders are removed: all below the
    tables' folders but ``Warehouse.folders_in_use``.

    Returns (table_name, rows_before, rows_after) for the log's lines and the three tables.
    """
    specs = [STAGING_EVENTS, USERS, SONGPLAYS]
    before = {spec.name: rows.count() for spec, rows in zip(specs, wh.read_together(specs).values())}
    before[LOG_FILES] = lines.count()
    own = ["path", "line_no", "line"]
    # Written before it is filtered, as a filter above the parse would make Spark parse each line twice.
    parsed = parse_records(lines.where(~is_blank("line")), "line", STAGING_EVENTS, keep=own)
    written = wh.read_folder(wh.write_aside("log_parsed", parsed.select(*own, "userId", "page", "reason")))
    good = written.where("reason is null")
    # Read back from files, whose size Spark knows: a short list goes to every task, and no table is shuffled.
    gone = wh.read_folder(wh.write_aside("log_parsed", cancelled_listeners(good)))
    kept = good.join(gone, "userId", "left_anti").select(*own).union(lines.where(is_blank("line")).select(*own))
    quarantined = wh.read_table(QUARANTINE).limit(0) if wh.exists(QUARANTINE) else None
    users = gone.withColumnRenamed("userId", "user_id")
    wh.change_together(
        {STAGING_EVENTS: Change("userId", gone), USERS: Change("user_id", users), SONGPLAYS: Change("user_id", users)},
        {LOG_FILES: kept} | ({} if quarantined is None else {QUARANTINE: quarantined}),
    )
    after = {spec.name: rows.count() for spec, rows in zip(specs, wh.read_together(specs).values())}
    after[LOG_FILES] = wh.read_table(LOG_FILES).count()
    return wh.spark.createDataFrame(
        [(name, before[name], after[name]) for name in sorted(before)],
        "table_name string, rows_before bigint, rows_after bigint",
    )


def run_erase_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw deliveries, build the star from them, and erase the listeners who cancelled."""
    wh = Warehouse(spark, run_dir(spark, "erase_listeners", source_dir))
    lines = read_table(spark, source_dir, "log_files").select("path", "line_no", "line")
    files = read_table(spark, source_dir, "song_files").select("path", "body")
    star = build_star(stage_log(wh, lines), stage_songs(wh, files)).tables()
    # Every row counts here, also those that a validated load would reject.
    wh.replace_together({replace(spec, not_null=(), check_widths=False): star[spec.name] for spec in STAR})
    return erase_listeners(wh, lines)
