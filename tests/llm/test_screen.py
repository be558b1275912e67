"""Screening rows before a join never changes its result."""

import pytest
from pyspark.sql import functions as F

from encore.llm import exact_dedup, near_dedup, screen


@pytest.mark.parametrize("listed", [0, 1, 50, 3000])
def test_no_listed_key_is_turned_away(spark, listed):
    keys = spark.range(listed).select((F.col("id") * 7).alias("key")).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    rows = spark.range(30_000).select("id").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    passed = {r.id for r in rows.where(screen.may_match(F.col("id"), keys, F.col("key"))).collect()}
    assert passed >= {None, *range(0, 7 * listed, 7)}
    assert len(passed) <= listed + 60


def test_deduplication_is_the_same_without_a_screen(spark, monkeypatch):
    """The texts are made up for the test."""
    base = [f"text number {n} has a few words of its own {n} {n + 1} {n + 2} and then some more" for n in range(60)]
    texts = base + base[:20] + [t + " edited" for t in (f"{b} {b} {b}" for b in base[:10])] + [f"{b} {b} {b}" for b in base[:10]]
    docs = spark.createDataFrame([(n % 85, t) for n, t in enumerate(texts)] + [(None, base[3])], "doc_id long, text string")

    def run():
        return [sorted(map(str, drop(docs).collect())) for drop in (exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates)]

    screened = run()
    for module in (exact_dedup, near_dedup):
        monkeypatch.setattr(module, "may_match", lambda key, keys, listed: F.lit(True))
    assert run() == screened
