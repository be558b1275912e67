"""Song feedback and the comparison of log days against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from encore.plans import drift, feedback
from encore.tables import STAGING_EVENTS
from tests.conftest import data_dir
from tests.test_history_and_growth import low


@pytest.fixture(params=["sf0.001", "odd"])
def source(request):
    return os.path.join(data_dir(), request.param)


def test_reactions_go_to_the_song_before(spark, source):
    events = spark.read.parquet(f"{source}/listen_events.parquet").collect()
    plays = defaultdict(list)
    counts = defaultdict(Counter)
    for e in events:
        if e.auth == "Logged In" and e.length is not None and e.length > 0:
            plays[e.sessionId].append(e)
            counts[e.song, e.artist]["plays"] += 1
    for e in events:
        if e.page in feedback.REACTIONS:
            earlier = [p for p in plays[e.sessionId] if p.itemInSession < e.itemInSession]
            if earlier:
                p = max(earlier, key=lambda p: low(p.itemInSession, p.ts, p.song, p.artist))
                counts[p.song, p.artist][feedback.REACTIONS[e.page]] += 1
    want = {(*key, c["plays"], c["thumbs_up"], c["thumbs_down"], c["playlist_adds"]) for key, c in counts.items()}
    got = [tuple(r) for r in feedback.run_song_feedback(spark, source).collect()]
    assert set(got) == want and len(got) == len(want)
    assert sum(c["thumbs_up"] for c in counts.values())


def check(values, distinct, median):
    """Whether the estimates fit the values."""
    exact = len(set(values))
    assert abs(distinct - exact) <= max(1, 0.05 * exact)
    if median is not None:
        assert sum(v <= median for v in values) >= 0.49 * len(values)
        assert sum(v >= median for v in values) >= 0.49 * len(values)


def test_days_are_compared_with_the_week_before(spark, source):
    by_day = defaultdict(list)
    for e in spark.read.parquet(f"{source}/listen_events.parquet").collect():
        by_day[date(1970, 1, 1) + timedelta(days=e.ts // drift.DAY_MS)].append(e)
    got = drift.run_compare_log_days(spark, source).collect()
    assert {(r.day, r.column_name) for r in got} == {(d, c) for d in by_day for c in STAGING_EVENTS.columns}
    assert len(got) == 18 * len(by_day)
    for r in got:
        week = [e for n in range(1, 8) for e in by_day.get(r.day - timedelta(days=n), [])]
        text = STAGING_EVENTS.schema[r.column_name].dataType.simpleString() == "string"
        for rows, prefix in ((by_day[r.day], ""), (week, "week_")):
            values = [e[r.column_name] for e in rows if e[r.column_name] is not None]
            assert r[f"{prefix}rows"] == len(rows)
            assert r[f"{prefix}nulls"] == len(rows) - len(values)
            assert (r[f"{prefix}median"] is None) == (text or not values)
            check(values, r[f"{prefix}distinct_values"], r[f"{prefix}median"])
