"""URL filtering by rules and by trust that spreads over links between hosts.

A rule names a host and a path prefix. A host is a trusted seed as far as allow rules fit its
pages, and a blocked one as far as block rules do. Trust spreads along links (a trusted host vouches for what it links to), and
distrust against them (a host that links to blocked ones is suspect), both as a personalised
PageRank. Urls without a rule get the verdict of their host.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str  # fits urls whose path starts with it

    @property
    def text(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty
    for a null url or one without ``://``."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits_host(name: Column, rule: Rule) -> Column:
    return (name == rule.host) | name.endswith("." + rule.host)


def fitting_rule(name: Column, place: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        struct = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(_fits_host(name, rule) & place.startswith(rule.path), struct).otherwise(out)
    return out


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target): every absolute link in the pages' html, with its page's url."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?(https?://[^"'\s>]+)"""), 1)
    return pages.select(F.col("url").alias("source"), F.explode(links).alias("target"))


def host_links(links: DataFrame) -> DataFrame:
    """(a, b, count): the number of links from host a to host b. They are counted before
    anything is joined, so a host with very many pages is as many rows as it has neighbours."""
    return (
        links.select(host(F.col("source")).alias("a"), host(F.col("target")).alias("b"))
        .where("a <> b and a <> '' and b <> ''")
        .groupBy("a", "b")
        .count()
    )


def spread(pairs: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """(host, trust, distrust) of every host that trust or distrust reaches.

    ``seeds`` holds (kind, host, weight) with kind trust or distrust. Each kind starts with a mass
    of 1, dealt to its seeds by weight; a host keeps 1 - damping of what comes in and passes the rest on by its links.
    Rounds go on until less than ``tolerance`` of the mass is on its way and it reaches no new host.
    """
    ways = pairs.select(
        F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to"), "count"
    ).union(pairs.select(F.lit("distrust"), "b", "a", "count"))
    degree = ways.groupBy("kind", "host").agg(F.sum("count").alias("all"))
    share = (F.col("count") / F.col("all")).alias("share")
    ways = written(ways.join(degree, ["kind", "host"]).select("kind", "host", "to", share), "host-links")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    mass = (F.col("weight") / F.col("total")).alias("mass")
    moving = written(seeds.join(total, "kind").select("kind", "host", mass), "seed-mass")
    kept = moving.select("kind", "host", (F.col("mass") * (1 - damping)).alias("score"))
    left = 1.0
    while left > tolerance or not moving.join(reached, ["kind", "host"], "left_anti").isEmpty():
        reached = kept.select("kind", "host").distinct()
        moving = written(
            moving.join(ways, ["kind", "host"])
            .groupBy("kind", F.col("to").alias("host"))
            .agg(F.sum(F.col("mass") * F.col("share") * damping).alias("mass")),
            "moving-mass",
        )
        left *= damping
        kept = kept.unionByName(moving.select("kind", "host", (F.col("mass") * (1 - damping)).alias("score")))
    return kept.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "trust", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "distrust", F.col("score"))), F.lit(0.0)).alias("distrust"),
    )


def judge_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.5,
    damping: float = 0.7,
    tolerance: float = 0.01,
) -> DataFrame:
    """A verdict for every row of ``pages``: page_id, host, path, rule, verdict, trust, distrust.

    ``links`` holds (source, target) urls. Without a fitting rule, a url is blocked when distrust
    makes up more than ``threshold`` of what its host has of both, and allowed otherwise, as are
    urls without a host and hosts that no seed reaches. Rows that repeat are judged alike, null
    urls have an empty host and path, extra columns are ignored, and empty tables are fine.
    """
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    urls = urls.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules))
    # How much of each host the rules allow and block.
    seeds = written(
        urls.where("host <> ''")
        .groupBy("host")
        .agg(*(F.count_if(F.col("ruled.verdict") == v) / F.count(F.lit(1)) for v in ("allow", "block")))
        .toDF("host", "trust", "distrust")
        .unpivot("host", ["trust", "distrust"], "kind", "weight")
        .where("weight > 0"),
        "seeds",
    )
    scores = written(spread(written(host_links(links), "host-pairs"), seeds, damping, tolerance), "host-scores")
    suspect = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    return urls.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        "ruled.rule",
        F.coalesce("ruled.verdict", F.when(suspect, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
