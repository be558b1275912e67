"""Licence notices in documents, found with built-in SQL functions alone.

Texts and notices become sequences of hashed four-word shingles. Two steps find the notices:

1. MinHash bands over overlapping windows fetch the notices that a text may hold. A window of eight
   shingles starts at every word, and each band keeps the least hash of every window. Two windows
   agree in a band with a probability equal to their likeness, so equal ones always do. With 80 % of a
   notice's shingles left, eight in a row are untouched somewhere (a changed word costs four), so a
   notice is fetched for certain. Shorter notices are fetched by windows of a single shingle.
2. What a text has in common with the notices fetched for it is counted exactly, in overlapping
   windows as long as each notice asks.

Licences share many passages, so a passage counts for the licence whose notice has most in common
with the text there.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.license_notices import NOTICES, long_notices, short_wordings
from encore.llm.storage import written

__all__ = ["NOTICES", "find_licenses", "notice_shingles"]

SHINGLE = 4
#: Shingles in a window, a power of two, and hashes kept of each window.
WINDOW = 8
BANDS = 2


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _shingles(text: Column) -> Column:
    """Hashes of each four consecutive words, in order. Words are lower-cased runs of letters
    and digits; a text with fewer than four words has no shingle."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashed(all_words: Column) -> Column:
        return F.when(
            F.size(all_words) >= SHINGLE,
            F.transform(
                F.sequence(F.lit(0), F.size(all_words) - SHINGLE),
                lambda i: F.xxhash64(*(F.get(all_words, i + k) for k in range(SHINGLE))),
            ),
        ).otherwise(F.array().cast("array<bigint>"))

    return _bound(words, hashed)


def _band_keys(shingles: Column) -> Column:
    """The least hash of every window, for each band. Windows at the end may be shorter."""

    def with_next(step: int) -> Callable[[Column], Column]:
        later = lambda low: F.slice(low, 1 + step, F.size(low) + 1)
        return lambda low: F.zip_with(low, later(low), lambda a, b: F.least(a, b))

    def least(band: int) -> Column:
        low = F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band)))
        step = 1
        while step < WINDOW:  # the minimum of two neighbouring windows is that of one twice as long
            low = _bound(low, with_next(step))
            step *= 2
        return low

    return F.concat(*map(least, range(BANDS)))


def _shortest(wordings: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """The wordings that can be found and hold no other one of their licence."""
    plain = {(name, f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} ") for name, text in wordings}
    plain = sorted((x for x in plain if len(x[1].split()) >= SHINGLE), key=lambda x: (len(x[1]), x))
    kept: list[tuple[str, str]] = []
    for name, text in plain:
        if not any(name == other and part in text for other, part in kept):
            kept.append((name, text))
    return kept


def notice_shingles(
    spark, notices: Iterable[tuple[str, str]], wordings: Iterable[tuple[str, str]], containment: float
) -> DataFrame:
    """(notice, license, least, span, size, shingles, keys): the distinct shingles of every notice, and
    the window hashes that fetch it. ``least`` is the share of the notice that must be found:
    ``containment``, but all of a short wording."""
    rows = [(*x, containment) for x in notices] + [(*x, 1.0) for x in _shortest(wordings)]
    listed = json.dumps([dict(zip(("license", "text", "least"), x)) for x in rows])
    texts = spark.range(0, 1, 1, 1).select(
        F.posexplode(F.from_json(F.lit(listed), "array<struct<license string, text string, least double>>"))
    )
    cut = texts.select(F.col("pos").alias("notice"), "col.*").withColumn("all", _shingles(F.col("text")))
    wanted = F.array_distinct("all")
    short = F.size("all") * F.col("least") < WINDOW
    return cut.where(F.size("all") > 0).select(
        "notice", "license", "least", F.size("all").alias("span"), F.size(wanted).alias("size"),
        wanted.alias("shingles"),
        F.when(short, wanted).otherwise(F.array_distinct(_band_keys(F.col("all")))).alias("keys"),
    )


def _fetch(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(doc_id, shingles, keys, row) of the documents that have window hashes among ``keys``."""
    # The notices' hashes, some ten thousand, become a constant set in the query.
    listed = ", ".join(f"{r.key}L" for r in keys.select("key").distinct().collect())
    cut = docs.select("doc_id", _shingles(F.col("text")).alias("shingles"))
    hashed = cut.select("doc_id", "shingles", F.concat("shingles", _band_keys(F.col("shingles"))).alias("windows"))
    known = F.array_distinct(F.expr(f"filter(windows, x -> x in ({listed}))"))
    # The row number also keeps Spark from copying the hashing into the filter.
    looked = hashed.select("doc_id", "shingles", known.alias("keys"), F.monotonically_increasing_id().alias("row"))
    return looked.where(F.size("keys") > 0)


def find_licenses(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] | None = None,
    wordings: Iterable[tuple[str, str]] | None = None,
    containment: float = 0.8,
) -> DataFrame:
    """(doc_id, license, contained, first_word): each licence of which a document holds a notice,
    once, where most of one is found first.

    ``notices`` (license, text) count from ``containment`` of them on, short ``wordings`` only when
    whole; by default both are those of ``license_notices``. Whole texts are read. Null, empty and
    very short texts hold nothing and give no row, nor does a document without notices; repeated
    rows are one document; extra columns are ignored. The notices' number and length bound the
    table that every task holds.
    """
    notices = long_notices() if notices is None else notices
    wordings = short_wordings() if wordings is None else wordings
    known = written(notice_shingles(docs.sparkSession, notices, wordings, containment), "notice-shingles")
    if known.isEmpty():
        raise ValueError(f"no notice has {SHINGLE} words")
    keys = known.select("notice", F.explode("keys").alias("key"))
    texts = written(_fetch(docs, keys), "texts-with-keys")
    fetched = texts.select("row", F.explode("keys").alias("key")).join(F.broadcast(keys), "key")
    shingles = known.select("notice", "license", "least", "span", "size", F.explode("shingles").alias("shingle"))
    hits = (
        texts.select("doc_id", "row", F.posexplode("shingles").alias("at", "shingle"))
        .join(F.broadcast(shingles), "shingle")
        .join(fetched.select("row", "notice").distinct(), ["row", "notice"])
    )
    # Windows of twice a notice's length, starting at every length: each notice lies whole in one.
    last = F.floor(F.col("at") / F.col("span"))
    window = ["doc_id", "row", "notice", "license", "size", "least", "window"]
    found = (
        hits.withColumn("window", F.explode(F.array_distinct(F.array(last, F.greatest(last - 1, F.lit(0))))))
        .groupBy(*window, "shingle")
        .agg(F.min("at").alias("at"))
        .groupBy(*window)
        .agg(F.count(F.lit(1)).alias("common"), F.collect_list("at").alias("places"))
        .where(F.col("common") >= F.col("least") * F.col("size"))
    )
    found = written(found, "found-notices")
    # Each place goes to the licence with most in common; one that loses most of its places there
    # only resembles the other.
    place = found.select("*", F.explode("places").alias("at")).drop("places")
    rank = F.struct("common", (F.col("common") / F.col("size")).alias("contained"), "license")
    best = place.groupBy("row", "at").agg(F.max(rank)["license"].alias("winner"))
    return (
        place.join(best, ["row", "at"])
        .withColumn("won", (F.col("winner") == F.col("license")).cast("int"))
        .groupBy(*window, "common")
        .agg(F.sum("won").alias("won"), F.min("at").alias("first_word"))
        .where(2 * F.col("won") > F.col("common"))
        .select("doc_id", "license", (F.col("common") / F.col("size")).alias("contained"), "first_word")
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("contained", (-F.col("first_word")).alias("place"))).alias("best"))
        .select("doc_id", "license", "best.contained", (-F.col("best.place")).alias("first_word"))
    )
