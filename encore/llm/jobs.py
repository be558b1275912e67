"""The corpus operators as jobs over a folder of tables (``<source_dir>/<name>.parquet``).

Each job applies one operator with production settings to its whole table and returns the result
in a compact form: identifiers, counts and digests rather than texts. Jobs that tokenize take the
folder of tokenizer files, which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
)
from encore.session import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def token_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the byte-level vocabulary."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.tiktoken").read_bytes()


def run_pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into power-of-two sequences of at most 2048 tokens."""
    packed = packing.pack(read_table(spark, source_dir, "documents"), token_ranks(tokenizer_dir))
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def run_mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents repeated so that sources weigh as the square roots of their sizes."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"))


def run_score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probabilities of every document under a model that has not seen fold 2 of 7."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(_fold(7) != 2))
    scored = language_model.score(docs, model)
    return scored.select(
        "doc_id",
        (_fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def run_find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, and spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    standard = F.filter("found", lambda s: s["kind"].isin(personal_data.STANDARD))
    return found.select(
        "doc_id",
        *(count(kind) for kind in personal_data.STANDARD),
        F.sha2(listed(standard), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def quality_model(spark: SparkSession, source_dir: str) -> quality.NeighbourModel:
    """The quality classifier, learned from the labelled documents outside fold 2 of 4."""
    labels = read_table(spark, source_dir, "labels").where(_fold(4) != 2)
    chosen = quality.choose_labelled(labels.select("doc_id", F.col("quality").alias("label")))
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return quality.fit_neighbours(docs.join(F.broadcast(chosen), "doc_id"))


def run_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, and whether it passes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, source_dir))
    return scored.select(
        "doc_id",
        (_fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.PASSES).cast("int").alias("predicted"),
    )


def run_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    marked = exact_dedup.mark_duplicates(read_table(spark, source_dir, "documents"))
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document its class of near duplicates and its number of links."""
    found = near_dedup.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "class_id", "links")


def run_find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices that documents hold."""
    return licenses.find_licenses(read_table(spark, source_dir, "documents"))


def run_drop_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document its number of lines, how many of them repeat other documents' lines, and a
    digest of the text without those."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", (F.length(F.regexp_replace(F.coalesce("text", F.lit("")), "[^\n]+", "")) + 1).alias("n_lines")
    )
    cut = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs))
    return cut.select(
        "doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
