"""Exact deduplication of document batches against immutable snapshots.

A snapshot keeps one row per distinct text (its SHA-256 digest, the largest document id and the
number of copies), dealt into hash buckets, and one static binary-fuse filter per bucket. A new
batch is first grouped by itself; its distinct digests then pass the filters, which turn away
almost every text the snapshot has never seen, and only the rest join the snapshot's exact
buckets, where the texts themselves are compared byte by byte, one of each side per digest.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm import fuse_filter
from encore.llm.screen import may_match
from encore.llm.storage import written

#: Distinct texts per filter, and screened digests per task: a few MB either way.
BUCKET_ROWS = 100_000


@dataclass(frozen=True)
class Snapshot:
    """groups: (bucket, key, digest, keep_id, copies); filters: (bucket, filter);
    texts: the (doc_id, text) of the documents the snapshot was made of."""

    groups: DataFrame
    filters: DataFrame
    texts: DataFrame
    buckets: int


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest): the SHA-256 digest of each whole text; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), _digest(F.col(text_col)).alias("digest"))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _groups(ids: DataFrame) -> DataFrame:
    return ids.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")
    )


def _bucket(buckets: int):
    return F.pmod(F.col("key"), F.lit(buckets)).cast("int").alias("bucket")


def take_snapshot(ids: DataFrame, texts: DataFrame) -> Snapshot:
    """Freeze a set of documents: ``ids`` is the result of ``digests``, ``texts`` has their
    (doc_id, text)."""
    distinct = written(
        _groups(ids).withColumn("key", F.xxhash64("digest")), "snapshot-groups"
    )
    buckets = max(1, -(-distinct.count() // BUCKET_ROWS))
    groups = distinct.select(_bucket(buckets), "key", "digest", "keep_id", "copies")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = fuse_filter.build(rows["key"].to_numpy())
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "filter": [made]})

    filters = groups.select("bucket", "key").groupBy("bucket").applyInPandas(
        build, "bucket int, filter binary"
    )
    return Snapshot(groups, written(filters, "snapshot-filters"), texts, buckets)


def _screen(batch_groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The batch's groups whose digest may be in the snapshot."""
    # A batch much larger than the snapshot splits each bucket over several tasks.
    parts = max(1, -(-batch_groups.count() // (BUCKET_ROWS * snapshot.buckets)))
    keys = batch_groups.withColumn("key", F.xxhash64("digest")).select(
        _bucket(snapshot.buckets),
        F.pmod(F.hash("key"), F.lit(parts)).alias("part"),
        "key",
        "digest",
    )
    filters = snapshot.filters.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "filter"
    )

    def test(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or own.empty:
            return rows[["digest"]].iloc[:0]
        hit = fuse_filter.may_contain(own["filter"].iloc[0], rows["key"].to_numpy())
        return rows.loc[hit, ["digest"]]

    return (
        keys.groupBy("bucket", "part")
        .cogroup(filters.groupBy("bucket", "part"))
        .applyInPandas(test, "digest binary")
    )


def _differing(matched: DataFrame, texts: DataFrame) -> DataFrame:
    """The matched digests whose two texts, the batch's and the snapshot's, are not the same.

    Only texts whose id may be asked for move, once; building the hash side from those ids spares
    sorting the texts.
    """
    asked = matched.select("digest", F.explode(F.array("keep_id", "old_id")).alias("doc_id"))
    possible = texts.where(may_match(F.col("doc_id"), asked, F.col("doc_id")))
    found = possible.join(asked.hint("shuffle_hash"), "doc_id").select(
        "digest", F.coalesce("text", F.lit("")).alias("text")
    )
    # Another row may repeat the id with another text.
    own = found.where(_digest(F.col("text")) == F.col("digest"))
    return own.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where(
        "a != b"
    ).select("digest", F.lit(True).alias("differs"))


def merge_batch(ids: DataFrame, texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """(digest, keep_id, copies) of every text found more than once in snapshot and batch.

    ``ids`` is the batch's result of ``digests``, ``texts`` has its (doc_id, text). The batch's
    own copies are grouped first, so a text with millions of copies is one row by the time it
    meets the snapshot, and its bytes are compared once. Two texts with one digest stop the job.
    """
    batch = written(_groups(ids), "batch-groups")
    seen = written(_screen(batch, snapshot), "batch-positives")
    exact = snapshot.groups.select(
        "digest", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies")
    )
    matched = written(batch.join(seen, "digest").join(exact, "digest"), "batch-matches")
    columns = ["doc_id", "text"]
    differing = _differing(matched, texts.select(columns).unionByName(snapshot.texts.select(columns)))
    total = F.col("copies") + F.col("old_copies")
    both = written(
        matched.join(differing, "digest", "left").select(
            "digest",
            F.greatest("keep_id", "old_id").alias("keep_id"),
            F.when(F.col("differs"), F.raise_error(F.lit("two texts share a SHA-256 digest")))
            .otherwise(total)
            .alias("copies"),
        ),
        "merged-groups",
    )
    old = snapshot.groups.select("digest", "keep_id", "copies")
    alone = batch.unionByName(old).where("copies > 1").join(both, "digest", "left_anti")
    return both.unionByName(alone)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` the copy of its text that stays.

    The documents with an even id hash are frozen as a snapshot and the others arrive as a batch,
    so one table goes through the same path as a growing corpus. Returns (doc_id, keep_id,
    group_size, kept, digest), one row per input row. Texts are equal when identical; null counts
    as empty. Of equal texts the largest id stays. Rows that repeat an id share its fate: all are
    kept if it is the group's largest. An empty table gives an empty result, and other columns
    are ignored.
    """
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    ids = written(digests(docs).withColumn("first", first), "digests")
    snapshot = take_snapshot(ids.where("first"), docs.where(first))
    repeated = written(merge_batch(ids.where("not first"), docs.where(~first), snapshot), "repeated")
    keep = F.coalesce("keep_id", "doc_id")
    return ids.join(repeated, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with the largest id that has it; all columns stay. A row
    goes by its id and text, so another text under the same id stays, and of rows that repeat
    both one stays."""
    rows = mark_duplicates(docs).groupBy(F.col("doc_id").alias("copy_id"), "digest", "kept").count()
    copies = written(rows.where("not kept or count > 1"), "copies")
    digest = _digest(docs["text"])
    copy = docs["doc_id"].eqNullSafe(copies["copy_id"]) & (digest == copies["digest"])
    may_be_copy = may_match(docs["doc_id"], copies, F.col("copy_id"))
    possible = docs.where(may_be_copy)
    # Only the rows that occur several times are grouped, not all texts.
    repeated = possible.join(copies.where("kept"), copy, "left_semi")
    one = repeated.groupBy(digest).agg(F.first(F.struct(*(docs[c] for c in docs.columns))).alias("row"))
    alone = docs.where(~may_be_copy).unionByName(possible.join(copies, copy, "left_anti"))
    return alone.unionByName(one.select("row.*"))
