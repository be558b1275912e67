"""Ordered operations per key that stay parallel when one key holds a large share of rows.

A window ``partitionBy(key).orderBy(...)`` sorts all rows of a key in one task. Here each key
is cut into buckets (an hour of event time, say): windows run per (key, bucket), and the
values that cross a bucket boundary come from a per-bucket summary, which has one row per
(key, bucket) and is small whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the same key in ``order``.

    ``bucket`` must grow with ``order`` (for example ``ts div 3600000`` for ``ts``). The first
    row of a key gets NULL. Rows equal in ``order`` are taken in an unspecified order, so
    ``order`` should include every column whose value matters.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    inner = df.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
    )
    # The last row of each bucket: greatest in ``order``; fields are named by position since
    # ``cols`` may repeat columns of ``order``. Aggregated from the windowed rows, which are
    # already partitioned by (keys, bucket), so the data is shuffled once.
    last_row = F.struct(
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)],
    )
    last = inner.groupBy(*keys, bucket).agg(F.max(last_row).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    boundary = last.select(*keys, bucket, F.lag("_last").over(by_bucket).alias("_before"))

    joined = inner.join(boundary, [*keys, bucket], "left")
    for i, c in enumerate(cols):
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_rn") == 1, F.col("_before")[f"c{i}"]).otherwise(F.col(f"_lag_{c}")),
        )
    return joined.drop("_rn", "_before", *[f"_lag_{c}" for c in cols])


def gap_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    gap: int,
    bucket_width: int,
    name: str = "run",
) -> DataFrame:
    """Number the runs of each key in which every row follows the previous one by at most
    ``gap`` (in units of ``time_col``, an integer column). Rows get their run number in
    ``name``, counted from 1 per key.

    One shuffle of the rows, by (key, bucket of ``bucket_width``): inside a bucket a window
    finds the runs that start there; a per-bucket summary (first and last time, runs started
    after the first row) decides whether the bucket's first row starts a run and how many
    runs precede the bucket. Any positive width gives the same result; smaller widths spread
    a hot key over more tasks.
    """
    t = F.col(time_col)
    bucketed = df.withColumn("_bucket", F.floor(t / F.lit(bucket_width)))
    w = Window.partitionBy(key, "_bucket").orderBy(time_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(time_col).over(w)
    inner_start = F.when(prev.isNotNull() & (t - prev > F.lit(gap)), F.lit(1)).otherwise(F.lit(0))
    inner = bucketed.withColumn("_start", inner_start).withColumn(
        "_inner_run", F.sum("_start").over(running)
    )
    buckets = inner.groupBy(key, "_bucket").agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.sum("_start").alias("_inner_starts"),
    )
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_bucket)
    first_starts = F.when(
        prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap)), F.lit(1)
    ).otherwise(F.lit(0))
    summary = buckets.withColumn("_first_starts", first_starts).withColumn(
        "_starts", F.col("_first_starts") + F.col("_inner_starts")
    ).select(
        key,
        "_bucket",
        "_first_starts",
        (F.sum("_starts").over(by_bucket) - F.col("_starts")).alias("_offset"),
    )
    return (
        inner.join(summary, [key, "_bucket"], "left")
        .withColumn(
            name,
            (F.col("_offset") + F.col("_first_starts") + F.col("_inner_run")).cast("long"),
        )
        .drop("_bucket", "_start", "_inner_run", "_first_starts", "_offset")
    )


def latest_before(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    valid_from: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket,
) -> DataFrame:
    """Add to every row the version of its key that held at ``time``: the one with the latest
    ``valid_from`` that is not later, then the greatest in ``order``. ``carry`` names the versions'
    columns to add; they are NULL for a row without a key or before the first version.

    ``bucket`` turns a time column into an interval that grows with it (an hour, say). Rows and
    versions meet per (key, interval), so a key with a large share of all rows is spread; what held
    when an interval began comes from a summary with one row per key and interval. Both inputs may
    have any other columns; those of ``rows`` are kept.
    """
    version = F.struct(F.col(valid_from).alias("from"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                       *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    changes = versions.select(
        F.col(key).alias("_key"), F.col(valid_from).alias("_time"), version.alias("_version"), F.lit(None).alias("_row")
    )
    asked = rows.select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(None).alias("_version"),
        F.struct(*rows.columns).alias("_row"),
    )
    # Rows without a key belong nowhere, so they may be dealt by their content.
    place = F.when(F.col("_key").isNull(), F.pmod(F.xxhash64("_row"), F.lit(1024))).otherwise(0)
    both = changes.unionByName(asked).withColumns({"_bucket": bucket(F.col("_time")), "_place": place})
    so_far = Window.partitionBy("_key", "_bucket", "_place").orderBy("_time", F.col("_row").isNotNull())
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = both.withColumn("_held", F.max("_version").over(running))
    ends = both.where("_version is not null or _key is not null").groupBy("_key", "_bucket").agg(
        F.max("_version").alias("_last")
    )
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("_key", "_bucket", F.max("_last").over(earlier).alias("_before"))
    held = F.coalesce("_held", "_before")
    return inner.where("_row is not null").join(before, ["_key", "_bucket"], "left").select(
        "_row.*", *[held[f"c{i}"].alias(c) for i, c in enumerate(carry)]
    )
