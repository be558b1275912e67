"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's target rate: the
characters the source should contribute over those it has. The count inverts the Poisson
distribution at a uniform number hashed from seed and document id, so a rerun or a recomputed
task repeats every document exactly as before. The copies are then shuffled globally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from encore.llm.storage import written


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, size): characters per source, counting one per document so none has size 0."""
    size = F.coalesce(F.char_length("text"), F.lit(0)) + 1
    return docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """(source, weight): weights between the sources' own sizes (exponent 1) and equal shares
    (exponent 0)."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def target_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): mean repetitions that give each source its share of ``epochs`` times the
    corpus. Weights need not add up to 1; a source without a weight gets rate 0."""
    known = sizes.join(
        weights.select(F.col("source").alias("name"), "weight"),
        F.col("source").eqNullSafe(F.col("name")),
        "left",
    ).select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    all_size, all_weight = known.agg(F.sum("size"), F.sum("weight")).first()
    per_weight = float(epochs) * all_size / all_weight if all_weight else 0.0
    return known.select("source", (F.col("weight") * F.lit(per_weight) / F.col("size")).alias("rate"))


def poisson_quantile(u: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """The least count k whose Poisson distribution function at ``rate`` exceeds ``u``."""
    out = np.zeros(len(u), np.int64)
    for mean in np.unique(rate[rate > 0]):
        rows = rate == mean
        top = int(mean + 12 * np.sqrt(mean) + 40)
        k = np.arange(1, top + 1)
        log_p = np.concatenate([[0.0], np.cumsum(np.log(mean) - np.log(k))]) - mean
        out[rows] = np.searchsorted(np.cumsum(np.exp(log_p)), u[rows], side="right")
    return out


@F.pandas_udf(LongType())
def _draw(u: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series(poisson_quantile(u.to_numpy(), rate.to_numpy()))


# The counts are filtered and used. Of a deterministic function Spark would make two calls for that, and
# every task would hold two Python workers, which the executor then keeps for later stages.
_copies = _draw.asNondeterministic()


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 17
) -> DataFrame:
    """``docs`` repeated so that each source has its target share, in random order.

    ``weights`` holds (source, weight); without it the square root of each source's size is
    used. The result has the columns of ``docs`` and one row per copy. Documents of an
    over-represented source may appear no time at all, as the method samples them. A null source
    is a source of its own; null texts count as empty; rows that repeat an id get the same count;
    extra columns are carried along; an empty table gives an empty result.
    """
    sizes = written(source_sizes(docs), "source-sizes")
    rates = target_rates(sizes, tempered_weights(sizes) if weights is None else weights, epochs)
    rates = written(rates, "source-rates")
    # The upper 53 bits of the hash make a uniform number in [0, 1).
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) * F.lit(2.0**-53)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), u.alias("u"))
    counted = whole.join(rates, F.col("doc.source").eqNullSafe(F.col("source"))).select(
        "doc", _copies("u", "rate").alias("copies")
    )
    copies = counted.where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
    return (
        copies.select("doc", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy").alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("doc.*")
    )
