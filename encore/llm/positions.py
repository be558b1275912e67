"""Gap-free positions within groups, computed in parallel however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import written


def numbered(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``place``, from 0 within each value of ``group`` in ``order``, and ``total``, the
    group's number of rows.

    Rows are dealt into ranges of group and order, so a large group spreads over many tasks. Each
    task counts the rows of its groups, and the counts of earlier ranges say where its own begin.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    dealt = written(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
        "ranges",
    )
    counts = dealt.groupBy("_range", F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_count"), F.min("_row").alias("_first")
    )
    whole = Window.partitionBy("_group")
    before = F.sum("_count").over(whole.orderBy("_range")) - F.col("_count")
    starts = counts.select(
        F.col("_range").alias("_own"),
        "_group",
        (before - F.col("_first")).alias("_start"),
        F.sum("_count").over(whole).alias("total"),
    )
    same = (F.col("_range") == F.col("_own")) & F.col(group).eqNullSafe(F.col("_group"))
    return dealt.join(starts, same).select(
        *rows.columns, (F.col("_row") + F.col("_start")).alias("place"), "total"
    )
