"""Load modes, rejected loads, quality checks and the refresh job's idempotency."""

import os

import pytest
from pyspark.sql import types as T

from encore.plans import loads, staging, star
from encore.plans.quality import (
    Check,
    CheckFailed,
    assert_checks,
    column_violations,
    duplicate_keys,
    null_counts,
    orphan_counts,
    run_checks,
)
from encore.tables import USERS, TableSpec
from encore.warehouse import Warehouse
from tests.compare import normalise
from tests.conftest import data_dir
from tests.fixtures import catalog_df, events_df

KV = TableSpec(
    name="kv",
    schema=T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())]),
    not_null=("k",),
    widths={"v": 4},
    key=("k",),
)


def table(wh):
    return sorted(tuple(r) for r in wh.read(KV).collect())


@pytest.mark.parametrize(
    "mode, after_batch, after_empty",
    [
        ("replace", [(2, "x"), (3, "y")], []),
        ("replace_if_nonempty", [(2, "x"), (3, "y")], [(1, "a"), (2, "b")]),
        ("append", [(1, "a"), (2, "b"), (2, "x"), (3, "y")], [(1, "a"), (2, "b")]),
        ("upsert", [(1, "a"), (2, "x"), (3, "y")], [(1, "a"), (2, "b")]),
    ],
)
def test_load_modes(spark, scratch, mode, after_batch, after_empty):
    old = spark.createDataFrame([(1, "a"), (2, "b")], KV.schema)
    batch = spark.createDataFrame([(2, "x"), (3, "y")], KV.schema)
    empty = spark.createDataFrame([], KV.schema)
    wh = Warehouse(spark, os.path.join(scratch, "a"))
    wh.load(KV, old, "replace")
    wh.load(KV, batch, mode)
    assert table(wh) == after_batch
    wh2 = Warehouse(spark, os.path.join(scratch, "b"))
    wh2.load(KV, old, "replace")
    wh2.load(KV, empty, mode)
    assert table(wh2) == after_empty


def test_upsert_twice_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.load(KV, spark.createDataFrame([(1, "a"), (2, "b")], KV.schema), "replace")
    batch = spark.createDataFrame([(2, "x"), (3, "y")], KV.schema)
    wh.load(KV, batch, "upsert")
    once = table(wh)
    wh.load(KV, batch, "upsert")
    assert table(wh) == once


@pytest.mark.parametrize("bad_row", [(None, "a"), (5, "toolong")])
def test_rejected_load_keeps_old_rows(spark, scratch, bad_row):
    wh = Warehouse(spark, scratch)
    wh.load(KV, spark.createDataFrame([(1, "a")], KV.schema), "replace")
    result = wh.load(KV, spark.createDataFrame([(2, "b"), bad_row], KV.schema), "replace")
    assert not result.loaded and result.violations
    assert table(wh) == [(1, "a")]
    with pytest.raises(ValueError):
        result.raise_if_rejected()


def test_widths_count_bytes(spark):
    # 'é' is one character but two UTF-8 bytes; 'ééé' is 6 bytes, over a 4-byte width.
    df = spark.createDataFrame([(1, "éé"), (2, "ééé")], KV.schema)
    got = [tuple(r) for r in column_violations(df, KV).collect()]
    assert got == [("kv", "v", "too_wide", 1)]


def test_users_loads_follow_their_modes(spark, scratch):
    events = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "listen_events.parquet"))
    old, batch, rejected = loads.users_old_and_batch(events)
    old_ids = {r.user_id for r in old.collect()}
    batch_rows = sorted(tuple(r) for r in batch.collect())
    results = {}
    for mode in ("replace", "replace_if_nonempty", "append", "upsert"):
        wh = Warehouse(spark, os.path.join(scratch, mode))
        results[mode] = sorted(tuple(r) for r in loads.load_users_in_mode(wh, events, mode).collect())
    assert results["replace"] == batch_rows
    assert results["replace_if_nonempty"] == batch_rows
    assert len(results["append"]) == len(old_ids) + len(batch_rows)
    batch_ids = {r[0] for r in batch_rows}
    assert sorted(r for r in results["upsert"] if r[0] not in batch_ids) == sorted(
        tuple(r) for r in old.collect() if r.user_id not in batch_ids
    )
    # An empty batch: plays after the end of the log.
    wh = Warehouse(spark, os.path.join(scratch, "empty"))
    late = loads.load_users_in_mode(
        wh, events, "replace_if_nonempty", batch_from_ms=1_612_137_600_000
    )
    assert sorted(tuple(r) for r in late.collect()) == sorted(tuple(r) for r in old.collect())


def test_quality_checks_on_the_micro_fixture(spark):
    s = star.build_star(events_df(spark), catalog_df(spark))
    dups = sorted((r.table_name, r.key_value, r.rows) for r in duplicate_keys(s.users, USERS).collect())
    assert dups == [("users", "2", 2)]
    from encore.plans.checks import star_duplicate_keys, star_null_counts, star_references

    all_dups = sorted((r.table_name, r.key_value) for r in star_duplicate_keys(s).collect())
    assert all_dups == [("songplays", "10|0"), ("users", "2")]
    assert all(r.null_rows == 0 for r in star_null_counts(s).collect())
    assert all(r.orphan_rows == 0 and r.null_rows == 0 for r in star_references(s).collect())


def test_null_counts_count_rows(spark):
    df = spark.createDataFrame([(None, "a"), (1, None)], KV.schema)
    assert [(r.column_name, r.null_rows) for r in null_counts(df, KV).collect()] == [("k", 1)]


def test_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "c int")
    parent = spark.createDataFrame([(1,)], "p int")
    r = orphan_counts(child, "c", parent, "p").first()
    assert (r.orphan_rows, r.null_rows) == (2, 1)


def test_check_suite_order_and_failures(spark):
    checks = [Check("SELECT 1", 1), Check("SELECT 2", 3), Check("SELECT 3", 3)]
    report, failure = run_checks(spark, checks)
    assert [(r.position, r.passed) for r in report.collect()] == [(0, True), (1, False)]
    assert failure.position == 1 and failure.expected == 3 and failure.actual == 2
    with pytest.raises(CheckFailed, match="check 1"):
        assert_checks(spark, checks)
    assert run_checks(spark, [])[0].count() == 0
    _, no_rows = run_checks(spark, [Check("SELECT 1 WHERE false", 0)])
    assert no_rows is not None and no_rows.actual is None


def test_refresh_twice_gives_the_same_tables(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    lines = spark.read.parquet(os.path.join(source, "log_files.parquet")).select("path", "line_no", "line")
    files = spark.read.parquet(os.path.join(source, "song_files.parquet")).select("path", "body")
    wh = Warehouse(spark, scratch)
    first = normalise(staging.refresh_star(wh, lines, files).collect())
    names = ("staging_events", "staging_songs", "artists", "songs", "time", "users")
    tables = {n: normalise(wh.read_table(n).collect()) for n in names if wh.exists(n)}
    second = normalise(staging.refresh_star(wh, lines, files).collect())
    assert first == second
    for n, rows in tables.items():
        assert normalise(wh.read_table(n).collect()) == rows


def test_session_time_zone_changes_nothing(spark):
    before = sorted(tuple(r) for r in star.time_dim(events_df(spark)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(tuple(r) for r in star.time_dim(events_df(spark)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_negative_epoch_truncates_toward_zero(spark):
    from datetime import datetime

    from encore.functions import epoch_ms_to_second

    row = spark.createDataFrame([(-1500,)], "ts long").select(epoch_ms_to_second("ts").alias("t")).first()
    assert row.t == datetime(1969, 12, 31, 23, 59, 59)


def test_insert_by_position_and_clear(spark, scratch):
    from encore.tables import SONGPLAYS
    from encore.warehouse import insert_columns

    df = spark.createDataFrame([(7, 3)], "sessionId int, itemInSession int")
    row = insert_columns(df, SONGPLAYS, ["session_id", "songplay_id"]).first()
    assert (row.session_id, row.songplay_id, row.user_id) == (7, 3, None)
    with pytest.raises(ValueError):
        insert_columns(df, SONGPLAYS, ["session_id"])
    wh = Warehouse(spark, scratch)
    wh.load(KV, spark.createDataFrame([(1, "a")], KV.schema), "replace")
    wh.clear(KV)
    assert wh.read(KV).count() == 0 and wh.read(KV).columns == ["k", "v"]


@pytest.mark.parametrize("mode", ["replace", "replace_if_nonempty", "append", "upsert"])
def test_failed_load_keeps_old_rows_and_can_be_repeated(spark, scratch, monkeypatch, mode):
    """The load fails at its last step; the table keeps its rows, and a rerun completes it."""
    wh = Warehouse(spark, scratch)
    old = [(n, "a") for n in range(100)]
    wh.load(KV, spark.createDataFrame(old, KV.schema), "replace")
    batch = spark.createDataFrame([(0, "x"), (200, "y")], KV.schema)

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(wh, "publish_together", fail)
        with pytest.raises(OSError):
            wh.load(KV, batch, mode, batch_id="b1")
    assert table(wh) == old
    for _ in range(2):  # the second run is a replay of a batch already published
        wh.load(KV, batch, mode, batch_id="b1")
    want = {"append": [*old, (0, "x"), (200, "y")], "upsert": [(0, "x"), *old[1:], (200, "y")]}
    assert table(wh) == sorted(want.get(mode, [(0, "x"), (200, "y")]))


def test_tables_are_created_once_and_registered(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.create_tables([KV]) == ["kv"] and wh.create_tables([KV]) == []
    wh.load(KV, spark.createDataFrame([(1, "a")], KV.schema), "append")
    assert wh.register_views([KV]) == ["kv"]
    assert spark.sql("SELECT v FROM kv").first().v == "a"
    wh.drop_views([KV])
    assert not spark.catalog.tableExists("kv")


def test_load_from_query_text(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = {"source_rows": spark.createDataFrame([("a", 1), ("toolong", 2), ("b", None)], "x string, y int")}
    loaded = loads.load_query(wh, KV, "SELECT x, y AS other FROM source_rows", rows, ["v", "k"])
    assert [tuple(r) for r in loaded.collect()] == [(1, "a")]
    assert wh.read_table("kv_rejected").count() == 2
    with pytest.raises(ValueError):
        loads.load_query(wh, KV, "SELECT x FROM source_rows", rows, ["v", "k"])
    assert table(wh) == [(1, "a")]


def test_clock_hours_ignore_the_session_zone(spark):
    """New York skips 02:00 to 03:00 on 2021-03-14; plays then keep their UTC hour."""
    from encore.plans import listening

    ms = [1615689000000, 1615692600000]  # 02:30 and 03:30 UTC that day
    base = events_df(spark).limit(1).drop("ts")
    events = base.crossJoin(spark.createDataFrame([(m,) for m in ms], "ts long"))
    jobs = [listening.plays_per_hour, listening.weekday_hour_plays, listening.retention_cohorts]
    before = [sorted(map(tuple, job(events).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [sorted(map(tuple, job(events).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [r[0].hour for r in before[0]] == [2, 3]


def test_only_repeated_rows_are_shuffled_to_drop_repeats(spark):
    rows = [(i, None if i % 3 else "a", float(i)) for i in range(2000)] + [(7, None, 7.0)] * 3 + [(None, "A", None)] * 2
    table = spark.createDataFrame(rows, "a int, b string, c double")
    assert 6 <= table.where(loads.may_repeat(table)).count() < 20
    got = [tuple(r) for r in loads.distinct_rows(table).collect()]
    assert len(got) == len(set(got)) and set(got) == set(rows)
