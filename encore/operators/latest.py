"""Latest row per key, in the two flavours the warehouse needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_ties(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Every row whose ``time_col`` is the greatest of its key; ties are all kept.

    The rows are read once. Spark keeps only each task's latest rows per key before the shuffle (a rank
    compared with a constant), so even a key holding a third of all rows moves few of them. Rows with a
    NULL key or time are dropped.
    """
    known = df.dropna(subset=[*keys, time_col])
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(time_col).desc()))
    return known.withColumn("_rank", rank).where("_rank = 1").select(*df.columns)


def latest_one(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """One row per key: the one greatest in ``order`` (compared left to right).

    Implemented as ``max`` over a struct of the order columns followed by the carried
    columns, which Spark aggregates partially before the shuffle, so no key's rows are ever
    gathered in one place. Rows still tied on ``order`` differ only in ``carry``; the greatest
    of those is taken, so the result is deterministic.
    """
    best = F.max(F.struct(*[F.col(c) for c in list(order) + list(carry)])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + list(carry)]
    )
