"""Staging against a brute-force check: Python's strict JSON parser applied to every
raw line and file, with the same conversion rules."""

import json
import math
import os
import pyarrow.parquet as pq
import pytest

from encore.plans import staging
from encore.sources.files import below_prefix, read_log_lines, read_song_files
from encore.tables import STAGING_EVENTS, STAGING_SONGS
from encore.warehouse import Warehouse
from tests.conftest import data_dir

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _convert(value, dtype):
    """Converted value, or raise ValueError for a value that cannot be staged."""
    if value is None:
        return None
    kind = dtype.simpleString()
    if kind == "string":
        if isinstance(value, str):
            return value
        raise ValueError("non-string")
    if isinstance(value, bool):
        raise ValueError("boolean")
    if isinstance(value, str):
        if value == "":
            return None
        text = value.strip()
        if kind == "double":
            return float(text)
        number = int(text)
    elif isinstance(value, int):
        number = value
    elif isinstance(value, float):
        if kind == "double":
            return value
        raise ValueError("fraction for an integer")
    else:
        raise ValueError("not a scalar")
    if kind == "double":
        return float(number)
    lo, hi = INT_RANGES[kind]
    if not lo <= number <= hi:
        raise ValueError("out of range")
    return number


def strict_parse(text, spec):
    """(row, None) for a good record, (None, reason) for a bad one."""
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "json"
    if not isinstance(obj, dict):
        return None, "json"
    row = []
    for field in spec.schema.fields:
        try:
            row.append(_convert(obj.get(field.name), field.dataType))
        except ValueError:
            return None, field.name
    return tuple(row), None


def _canon(row):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_dir(), "sf0.01")


def test_log_lines_match_strict_parse(spark, source, scratch):
    table = pq.read_table(os.path.join(source, "log_files.parquet")).to_pylist()
    want_rows, want_bad = [], set()
    for r in table:
        if r["line"].strip(" \t\r\n") == "":
            continue
        row, reason = strict_parse(r["line"], STAGING_EVENTS)
        if reason:
            want_bad.add((r["path"], r["line_no"]))
        else:
            want_rows.append(_canon(row))
    wh = Warehouse(spark, scratch)
    lines = spark.read.parquet(os.path.join(source, "log_files.parquet")).select("path", "line_no", "line")
    got = [_canon(tuple(r)) for r in staging.stage_log(wh, lines).collect()]
    key = lambda r: tuple((v is None, repr(v)) for v in r)
    assert sorted(got, key=key) == sorted(want_rows, key=key)
    quarantined = {(r.path, r.line_no) for r in wh.read_table("staging_events_quarantine").collect()}
    assert quarantined == want_bad
    assert want_bad, "the raw log is known to hold bad lines"


def test_song_files_match_strict_parse(spark, source, scratch):
    table = pq.read_table(os.path.join(source, "song_files.parquet")).to_pylist()
    want_rows, want_bad = [], set()
    for r in table:
        row, reason = strict_parse(r["body"], STAGING_SONGS)
        if reason:
            want_bad.add(r["path"])
        else:
            want_rows.append(_canon(row))
    wh = Warehouse(spark, scratch)
    files = spark.read.parquet(os.path.join(source, "song_files.parquet")).select("path", "body")
    got = [_canon(tuple(r)) for r in staging.stage_songs(wh, files).collect()]
    key = lambda r: tuple((v is None, repr(v)) for v in r)
    assert sorted(got, key=key) == sorted(want_rows, key=key)
    assert {r.path for r in wh.read_table("staging_songs_quarantine").collect()} == want_bad


# Records below are made up for the test.
EDGE_LINES = [
    ('{"userId": 7, "auth": "Logged In"}', (7, "Logged In")),
    ('{"userId": "39", "auth": "A"}', (39, "A")),
    ('{"userId": "", "auth": "B"}', (None, "B")),
    ('{"userId": "x", "auth": "C"}', ["bad_value", "userId"]),
    ('{"userId": 3.5, "auth": "D"}', ["bad_value", "userId"]),
    ('{"userId": true, "auth": "E"}', ["bad_value", "userId"]),
    ('{"length": "NaN"}', ["bad_value", "length"]),
    ('{"length": "Infinity"}', ["bad_value", "length"]),
    ('{"length": "12d"}', ["bad_value", "length"]),
    ('{"auth": {"a": 1}, "userId": "x"}', ["bad_value", "auth"]),
    ('{"auth": "{not an object}"}', (None, "{not an object}")),
    ('{"userId": 1, "auth": "F"}{"userId": 2}', ["not_json", None]),
    ('{"userId": 1, "auth": "G"}]', ["not_json", None]),
    ('{"userId": 1, "auth": "H"}}', ["not_json", None]),
    ('{"userId": 1, "auth": "I"', ["not_json", None]),
    ('{"userId": 1}, {"userId": 2}', ["not_json", None]),
    ('[{"userId": 1}]', ["not_object", None]),
    ('12', ["not_object", None]),
    ('{"userId": null, "Auth": "x", "extra": 1}', (None, None)),
    ('{"auth": "caf\\u00e9"}', (None, "café")),
]


def test_parser_edge_cases(spark, scratch):
    rows = [("f.json", i + 1, text) for i, (text, _) in enumerate(EDGE_LINES)]
    rows.append(("f.json", 99, "   "))
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    parsed = {r.line_no: r for r in staging.parse_log_lines(lines).collect()}
    assert 99 not in parsed
    for i, (_, want) in enumerate(EDGE_LINES):
        r = parsed[i + 1]
        if isinstance(want, list):
            assert [r.reason, r.bad_column] == want, EDGE_LINES[i]
        else:
            assert r.reason is None and (r.userId, r.auth) == want, EDGE_LINES[i]


def test_stage_from_folders(spark, scratch):
    """Files in nested folders are all read; a prefix takes only the folders below it."""
    base = os.path.join(scratch, "landing")
    # Made-up deliveries for the test.
    files = {
        "log_data/2020/12/2020-12-07-events-000.json":
            '{"userId": "1", "ts": 1607335537385, "auth": "Logged In"}\n\n{"bad"\n',
        "song_data/A/A/A/TRAAA1.json": '{"song_id": "S1", "title": "One", "year": "1999"}',
        "song_data/A/A/B/TRAAB1.json": '{\n  "song_id": "S2",\n  "duration": ""\n}\n',
        "song_data/A/B/A/TRABA1.json": '{"song_id": "S3"}{"song_id": "S3"}',
    }
    for rel, text in files.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    lines = read_log_lines(spark, os.path.join(base, "log_data"))
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert [n for n, _ in got] == [1, 2, 3]
    parsed = staging.parse_log_lines(lines).collect()
    assert sorted((r.line_no, r.reason is None, r.userId) for r in parsed) == [
        (1, True, 1), (3, False, None)
    ]
    songs = read_song_files(spark, os.path.join(base, "song_data"))
    staged = staging.parse_song_files(songs).collect()
    assert sorted((r.song_id, r.reason is None) for r in staged if r.reason is None) == [
        ("S1", True), ("S2", True)
    ]
    assert len([r for r in staged if r.reason]) == 1
    relative = songs.selectExpr("substring_index(path, 'landing/', -1) AS path", "body")
    subset = below_prefix(relative, "song_data/A/A").collect()
    assert sorted(r.path for r in subset) == ["song_data/A/A/A/TRAAA1.json", "song_data/A/A/B/TRAAB1.json"]


def test_strict_load_keeps_old_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    good = spark.createDataFrame([("a.json", 1, '{"userId": 1}')], "path string, line_no int, line string")
    bad = spark.createDataFrame([("b.json", 1, '{"userId": 2}'), ("b.json", 2, '{"userId"')],
                                "path string, line_no int, line string")
    first = staging.stage_log_strict(wh, good).first()
    assert (first.lines, first.bad_lines, first.staged_rows, first.loaded) == (1, 0, 1, True)
    second = staging.stage_log_strict(wh, bad).first()
    assert (second.lines, second.bad_lines, second.staged_rows, second.loaded) == (2, 1, 0, False)
    assert [r.userId for r in wh.read(STAGING_EVENTS).collect()] == [1]


def test_jsonpaths_fill_columns_by_position(spark):
    from encore.sources.json_records import parse_records, read_jsonpaths
    from encore.tables import LOG_LINES_SCHEMA, TableSpec
    from pyspark.sql import types as T

    spec = TableSpec(name="t", schema=T.StructType([T.StructField("x", T.IntegerType()),
                                                    T.StructField("y", T.StringType())]))
    # Made-up record for the test.
    df = spark.createDataFrame([("f", 1, '{"a": {"b": [5, 6]}, "c": "q"}')], LOG_LINES_SCHEMA)
    paths = read_jsonpaths('{"jsonpaths": ["$[\'a\'][\'b\'][1]", "$.c"]}')
    row = parse_records(df, "line", spec, keep=[], paths=paths).first()
    assert (row.x, row.y, row.reason) == (6, "q", None)
    with pytest.raises(ValueError):
        parse_records(df, "line", spec, keep=[], paths=paths[:1])


def test_log_lines_numbered_across_splits(spark, scratch):
    """Line numbers stay exact when files are cut into many small splits."""
    base = os.path.join(scratch, "logs", "2020", "12")
    os.makedirs(base)
    want = []
    for f in range(3):
        path = os.path.join(base, f"2020-12-0{f + 1}-events-000.json")
        # Made-up lines for the test: some blank, some long.
        lines = [("" if i % 17 == 0 else f'{{"n": {i}, "pad": "{"x" * (i % 50)}"}}') for i in range(400)]
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        want += [(path, i + 1, text) for i, text in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_log_lines(spark, os.path.join(scratch, "logs"))
        got = sorted((r.path.replace("file:", ""), r.line_no, r.line) for r in df.collect())
        assert df.rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(want)


def test_numbering_log_lines_leaves_their_text_in_place(spark, scratch, capsys):
    # Made-up lines for the test: a blank one, and two that are equal.
    with open(os.path.join(scratch, "2020-12-01-events-000.json"), "w") as f:
        f.write('{"n": 1}\n\n{"n": 1}\n')
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a log that is too large to send around
    try:
        df = read_log_lines(spark, scratch)
        df.explain()
        assert sorted((r.line_no, r.line) for r in df.collect()) == [(1, '{"n": 1}'), (2, ""), (3, '{"n": 1}')]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_refresh_from_folders_reports_every_table(spark, scratch):
    """Made-up deliveries: two plays, one bad line, one song."""
    logs, songs = os.path.join(scratch, "log_data", "2020"), os.path.join(scratch, "song_data", "A", "B")
    os.makedirs(logs), os.makedirs(songs)
    play = {"auth": "Logged In", "length": 9.5, "ts": 1606780800000, "userId": "1", "sessionId": 1,
            "itemInSession": 0, "artist": "Alpha", "song": "One", "level": "free", "firstName": "Ann",
            "lastName": "Lee", "gender": "F", "location": "Here", "userAgent": "UA"}
    with open(os.path.join(logs, "2020-12-01-events-000.json"), "w") as f:
        f.write(json.dumps(play) + "\r\n{bad\n" + json.dumps(play | {"itemInSession": 1}) + "\n")
    song = {"song_id": "s1", "artist_id": "a1", "artist_name": "Alpha", "title": "One", "year": 2001,
            "duration": 9.5, "num_songs": 1}
    with open(os.path.join(songs, "TR1.json"), "w") as f:
        json.dump(song, f, indent=1)
    want = {(name, rows, True, rows) for name, rows in [
        ("staging_events", 2), ("staging_songs", 1), ("artists", 1), ("songs", 1), ("time", 1), ("users", 2),
        ("songplays", 2)]}
    for _ in range(2):
        assert {tuple(r) for r in staging.run_refresh_star_from_folders(spark, scratch).collect()} == want


@pytest.mark.parametrize("sizes", [[], [0], [5] * 300, [3, 0, 900, 7, 2, 60, 1, 900, 900, 4, 4, 130, 250, 9]])
def test_packed_files_keep_their_laws(spark, scratch, sizes):
    from encore.plans.compaction import pack_song_files, packed_ranges

    least = 64
    files = [(f"song_data/{i:04d}.json", "x" * size) for i, size in enumerate(sizes)]
    packed = pack_song_files(Warehouse(spark, scratch), spark.createDataFrame(files, "path string, body string"), least)
    assert sorted((r.path, r.body) for r in packed.collect()) == files
    assert packed.select("pack").distinct().count() == len(packed.inputFiles())
    ranges = sorted(packed_ranges(packed).collect(), key=lambda r: r.first_path)
    assert (sum(r.files for r in ranges), sum(r.bytes for r in ranges)) == (len(sizes), sum(sizes))
    assert all(a.last_path < b.first_path for a, b in zip(ranges, ranges[1:]))
    assert all(r.bytes >= least for r in ranges[:-1])
    bodies = dict(files)
    assert all(r.bytes - len(bodies[r.last_path]) < 8 * least for r in ranges)


def test_packed_catalog_stages_the_same_rows(spark, source, scratch):
    from encore.plans.compaction import pack_song_files

    files = spark.read.parquet(os.path.join(source, "song_files.parquet"))
    packed = pack_song_files(Warehouse(spark, scratch), files, 4096)
    rows = [sorted(map(repr, staging.parse_song_files(f).drop("pack").collect())) for f in (files, packed)]
    assert rows[0] == rows[1]


def test_small_files_are_read_by_a_bounded_number_of_tasks(spark, tmp_path, capsys):
    for i in range(5):
        (tmp_path / f"{i}.json").write_text(f'{{"song_id": "S{i}"}}')
    files = read_song_files(spark, str(tmp_path))
    assert sorted(r.body for r in files.collect()) == [f'{{"song_id": "S{i}"}}' for i in range(5)]
    files.explain()
    assert "Coalesce " in capsys.readouterr().out
