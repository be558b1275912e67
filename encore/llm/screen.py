"""A filter of fixed size that keeps rows out of a shuffle when they can't match a list of keys.

Before a wide table meets a list of keys, its rows pass a bitmap of the keys' hashes where they lie.
Rows whose bit is not set have no match and need not move; the join that follows decides about the
rest. The longer the list, the more rows pass: the saving shrinks, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written

WORDS = 2**17  # of 64 bits each: 1 MB


def _bit(key: Column) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(key), F.lit(WORDS * 64))
    return F.shiftright(place, 6).cast("int"), (place % 64).cast("int")


def may_match(key: Column, keys: DataFrame, listed: Column) -> Column:
    """False only if ``key`` is none of the ``listed`` values of ``keys``; NULL counts as a value."""
    word, bit = _bit(listed)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    words = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(mask).alias("bits"))
    every = keys.sparkSession.range(WORDS).select(F.col("id").cast("int").alias("word"))
    in_order = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    bitmap = written(
        every.join(words, "word", "left").agg(F.transform(in_order, lambda w: w["bits"]).alias("bitmap")), "screen"
    )
    word, bit = _bit(key)
    return F.bit_get(F.get(bitmap.scalar(), word), bit) == 1
