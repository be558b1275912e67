"""Gap-free surrogate keys computed in parallel.

``row_number().over(Window.orderBy(...))`` without ``partitionBy`` moves every row into one
task, and ``monotonically_increasing_id`` leaves gaps. ``dense_keys`` instead

1. range-partitions the rows on the order and sorts each partition, so partition *i* holds
   only rows that sort before those of partition *i + 1*;
2. tags each row with its partition and its position in the partition, and checkpoints the
   result, which fixes the sampled range bounds (two evaluations could otherwise disagree);
3. counts the rows of each partition (one row per partition) and turns the counts into
   running offsets;
4. adds each row's offset to its position.

Only step 3 is a single-task step, and it touches one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def dense_keys(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` ``start, start + 1, ...`` without gaps in ``order``.

    ``order`` holds sort expressions (``F.col('x').desc_nulls_first()`` and the like). Rows
    equal in the order get distinct numbers in an unspecified order. The key column is an
    ``int`` and comes first.
    """
    columns = df.columns
    ranged = (
        df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ).sortWithinPartitions(*order)
    tagged = ranged.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
        *columns,
    ).checkpoint(eager=True)

    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    # offsets has one row per partition of ``tagged``, so broadcasting it is bounded by the
    # partition count, not by the data.
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + position + F.lit(start)).cast("int").alias(name), *columns
    )
