"""Corpus preparation: from raw documents to packed training sequences.

``run(spark, source_dir)`` applies the stages in order to the documents of a folder of tables.
Every stage's result is written before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.exact_dedup import drop_duplicates
from encore.llm.jobs import quality_model, token_ranks
from encore.llm.mixing import mix_sources
from encore.llm.near_dedup import drop_near_duplicates
from encore.llm.packing import pack
from encore.llm.quality import keep_good
from encore.llm.storage import written
from encore.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, quality_model(spark, source_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square roots of their sizes."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into token sequences of power-of-two length."""
    return pack(docs, token_ranks())


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
