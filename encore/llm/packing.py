"""Packing tokenized documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up to n,
with as many full-length pieces as fit first. Every piece is a sequence of its own: no sequence
crosses documents, none is padded, and sequences of one length form a bucket from which a trainer
draws whole batches.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The token added to the vocabulary, as one id after its last rank. Texts that hold it are split there first.
END_OF_TEXT = "<|endoftext|>"
#: A run of white space too long for the splitting pattern's backtracking.
_LONG_BLANK = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}"
)
PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
)


@functools.lru_cache(maxsize=4)
def _encoder(ranks: bytes, pattern: str = SPLIT_PATTERN):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "corpus",
        pat_str=pattern,
        mergeable_ranks=merges,
        special_tokens={END_OF_TEXT: max(merges.values()) + 1},
    )


def token_ids(ranks: bytes, text: str) -> list[int]:
    """The ids of a whole text."""
    first, *others = text.split(END_OF_TEXT)
    ids = _plain_ids(ranks, first)
    for part in others:
        ids.append(_encoder(ranks).eot_token)
        ids += _plain_ids(ranks, part)
    return ids


def _plain_ids(ranks: bytes, text: str) -> list[int]:
    """The ids of a text without added tokens. All but the last character of a white-space run
    always form one piece, so very long runs are cut out and merged as they are."""
    encoder = _encoder(ranks)
    if len(text) < 100_000:
        return encoder.encode_ordinary(text)
    ids, done = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoder.encode_ordinary(text[done : run.start()])
        ids += _encoder(ranks, r"(?s).+").encode_ordinary(text[run.start() : end])
        done = end
    return ids + encoder.encode_ordinary(text[done:])


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """The powers of two, longest first, that add up to ``n_tokens``; none over ``longest``."""
    full, rest = divmod(n_tokens, longest)
    powers = (1 << bit for bit in reversed(range(rest.bit_length())))
    return [longest] * full + [p for p in powers if rest & p]


def pack(docs: DataFrame, ranks: bytes, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    ``ranks`` is the content of a byte-level vocabulary's rank file (one base64 token and its
    rank a line); each document's ids end with ``end_id``. Returns one row per sequence: doc_id,
    start (ids of the document before it), doc_tokens (all ids of the document), ids (unsigned
    little-endian 32-bit integers), length (also the bucket) and sequence_id (unique).

    A null text counts as empty and gives one sequence holding only ``end_id``. A repeated row or
    id is packed once per row, a null id stays null, other columns are ignored, and an empty table
    gives no rows. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few documents at a time, so that a task holds few token ids.
        parts = (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500))
        for batch in parts:
            doc_ids, starts, totals, pieces = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array(token_ids(shared.value, text.as_py()) + [end_id], "<u4")
                start = 0
                for length in piece_lengths(ids.size, longest):
                    doc_ids.append(doc_id)
                    starts.append(start)
                    totals.append(ids.size)
                    pieces.append(ids[start : start + length].tobytes())
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip((doc_ids, starts, totals, pieces), PIECES.types)],
                schema=PIECES,
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, start long, doc_tokens long, ids binary").select(
        "*",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        # The rows come straight from a scan, so a task that runs again numbers them alike.
        F.monotonically_increasing_id().alias("sequence_id"),
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length (``length=2048``, ``length=1024``, ...),
    so that a batch of equal lengths is read from one folder."""
    packed.write.partitionBy("length").parquet(path)
