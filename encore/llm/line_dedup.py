"""Repeated lines: menus, banners and notices that many documents share.

Every long line becomes a row of its hash, document and places; no text is shuffled to find the
repeats. The rows are dealt into ranges of (hash, document) and sorted within them, so each hash
comes by with its last document first. A task streams over its range: the first document of a hash
keeps its lines, the later ones lose them once enough documents have been seen. A hash that crosses
the border between two ranges is settled from one small summary per border, so a line that every
document holds still spreads over many tasks.

What remains is one compressed bitmap per document that says which of its lines stay.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.llm.storage import written

_LINES = "hash_a long, hash_b long, doc_id long, text_key long, places array<int>"
_KEY = ["hash_a", "hash_b"]


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def long_lines(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """The places of every line of at least ``min_chars`` characters, by the hash of the line without
    ASCII white space around it and with A-Z in lower case."""
    found: dict[bytes, list[int]] = {}
    for place, line in enumerate(text.split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip().lower()
            if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
                found.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(place)
    return found


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, places = [], [], []
            for row, text in enumerate(batch["text"]):
                lines = long_lines(text.as_py(), min_chars)
                hashes += lines.keys()
                rows += [row] * len(lines)
                places += lines.values()
            pair = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(pair[:, 0]),
                    pa.array(pair[:, 1]),
                    batch["doc_id"].take(pa.array(rows, pa.int64())),
                    batch["text_key"].take(pa.array(rows, pa.int64())),
                    pa.array(places, pa.list_(pa.int32())),
                ],
                names=["hash_a", "hash_b", "doc_id", "text_key", "places"],
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_key(F.col("text")).alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    # Rows that repeat id and text are one document.
    return texts.where("text is not null").mapInArrow(cut, _LINES).dropDuplicates([*_KEY, "doc_id", "text_key"])


def _judge(min_docs: int):
    """Streams one sorted range of lines. Gives the lines to drop, and as ``open`` what the range
    alone can't settle: the lines of its first hash, those of its last one if few documents have it
    so far, or else a row without places that says how many documents of it were seen."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opening, last, top, seen = None, None, None, None, 0

        def given(rows: pa.Table, drop: np.ndarray, is_open: np.ndarray) -> Iterator[pa.RecordBatch]:
            out = rows.append_column("docs", pa.array(np.ones(len(drop), np.int64))).append_column("open", pa.array(is_open))
            yield from out.filter(pa.array(drop | is_open)).to_batches()

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            if not rows.num_rows:
                continue
            a, b = (rows[c].to_numpy() for c in _KEY)
            start = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            size = np.diff(np.r_[start, a.size])
            before = np.zeros(start.size, np.int64)
            if last == (a[0], b[0]):
                before[0] = seen
            if opening is None:
                opening = (a[0], b[0])
            if last != (a[-1], b[-1]) or start.size > 1:
                last, seen, top = (a[-1], b[-1]), 0, rows.slice(int(start[-1]), 1)
            rank = np.arange(a.size) - np.repeat(start - before, size)
            many = np.repeat(size + before >= min_docs, size)
            # The last hash may go on: its rows wait until enough documents have it.
            ready = a.size if many[-1] else int(start[-1])
            held = rows.slice(ready)
            if many[-1]:
                seen = int(size[-1] + before[-1])
            is_open = (a == opening[0]) & (b == opening[1])
            drop = many & (rank > 0) & ~is_open
            yield from given(rows.slice(0, ready), drop[:ready], is_open[:ready])
        if held is not None and held.num_rows:
            yield from given(held, np.zeros(held.num_rows, bool), np.ones(held.num_rows, bool))
        elif last is not None and last != opening:
            none = pa.array([None], top.schema.field("places").type)
            mark = top.set_column(top.schema.get_field_index("places"), "places", none)
            mark = mark.append_column("docs", pa.array([seen])).append_column("open", pa.array([True]))
            yield from mark.to_batches()

    return judge


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, text_key, places): the lines each document loses, in one or more rows.

    A line of at least ``min_chars`` characters that at least ``min_docs`` documents hold stays only in
    the one of largest id.
    """
    lines = written(_hashed_lines(docs, min_chars), "lines")
    order = [*_KEY, F.col("doc_id").desc_nulls_last(), F.col("text_key").desc()]
    judged = written(
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_judge(min_docs), f"{_LINES}, docs long, open boolean"),
        "judged-lines",
    )
    document = F.struct("doc_id", "text_key")
    # At most two hashes per range.
    borders = judged.where("open").groupBy(*_KEY).agg(F.sum("docs").alias("all_docs"), F.max(document).alias("top"))
    settled = judged.where("open and places is not null").join(F.broadcast(borders), _KEY)
    late = settled.where((F.col("all_docs") >= min_docs) & ~document.eqNullSafe(F.col("top")))
    columns = ["doc_id", "text_key", "places"]
    return judged.where("not open").select(columns).unionByName(late.select(columns))


def _bitmap(places: np.ndarray) -> bytes:
    """A zero bit for every line to drop; lines after the last bit stay."""
    bits = np.ones((places.max() // 8 + 1) * 8, np.uint8)
    bits[places] = 0
    return zlib.compress(np.packbits(bits).tobytes(), 9)


def kept_lines(text: str, keep: bytes) -> str:
    """A text without the lines that its bitmap drops."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    lines = text.split("\n")
    return "\n".join(line for i, line in enumerate(lines) if i >= bits.size or bits[i])


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, text_key, n_dropped, keep) for every document that loses lines (see
    ``repeated_lines``): how many, and the compressed bitmap of those that stay. ``text_key`` is the
    xxhash64 of the text, by which rows that share an id are told apart.

    Lines are compared without white space around them and without regard to the case of A-Z. Null
    and empty texts are one empty line. Rows that repeat both id and text count once, and a null id is
    the smallest. Other columns are ignored; an empty table gives an empty result.
    """

    @F.pandas_udf("binary")
    def bitmaps(places: pd.Series) -> pd.Series:
        return places.map(_bitmap)

    lines = repeated_lines(docs, min_chars, min_docs).groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list("places")).alias("places")
    )
    return lines.select(
        "doc_id", "text_key", F.size("places").cast("long").alias("n_dropped"), bitmaps("places").alias("keep")
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the lines that ``bitmaps`` drop taken out of ``text``, and ``n_dropped``, their
    number. Texts without a bitmap stay as they are, nulls too."""

    @F.pandas_udf(StringType())
    def cut(texts: pd.Series, keep: pd.Series) -> pd.Series:
        return pd.Series([None if k is None else kept_lines(t, k) for t, k in zip(texts, keep)], dtype=object)

    mine = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("n_dropped").alias("_n"), "keep")
    same = docs["doc_id"].eqNullSafe(mine["_id"]) & (_text_key(docs["text"]) == mine["_key"])
    # Both sides are shuffled at every size: bitmaps grow with the documents. Hashing them spares sorting texts.
    found = docs.join(mine.hint("shuffle_hash"), same, "left")
    lost = mine["keep"].isNotNull()
    # Only texts that lose lines go through Python.
    text = F.when(lost, cut(F.when(lost, docs["text"]), mine["keep"])).otherwise(docs["text"])
    kept = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "n_dropped"]
    return found.select(*kept, F.coalesce("_n", F.lit(0)).cast("long").alias("n_dropped"))
