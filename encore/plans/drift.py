"""How each day's log compares with the week before, from one small summary per day.

A summary holds counts and two mergeable sketches of every column. Sketches of several days merge into
that of the days together, so earlier days are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import job_dir, read_table
from encore.tables import STAGING_EVENTS, TableSpec
from encore.warehouse import Warehouse

DAY_MS = 86_400_000
# Sizes that keep distinct counts within about 2 % and medians within 0.5 % of the ranks.
_LG_K, _K = 14, 800


def day_summaries(events: DataFrame, spec: TableSpec = STAGING_EVENTS) -> DataFrame:
    """(day, column_name, rows, nulls, values, ranks): per UTC date and column, in one pass. ``values`` is a
    sketch of the distinct values, ``ranks`` one of the numbers' order, NULL for text."""

    def facts(field: T.StructField):
        c = F.col(field.name)
        text = isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("nulls"),
            F.hll_sketch_agg(c.cast("string"), _LG_K).alias("values"),
            (F.lit(None).cast("binary") if text else F.kll_sketch_agg_double(c.cast("double"), _K)).alias("ranks"),
        )

    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / DAY_MS).cast("int"))
    days = events.groupBy(day.alias("day")).agg(F.array(*[facts(f) for f in spec.schema]).alias("columns"))
    return days.select("day", F.inline("columns"))


def _estimates(prefix: str = "") -> list:
    """Distinct values and median out of a summary's sketches."""
    some = F.col("rows") > F.col("nulls")
    return [
        F.when(some, F.hll_sketch_estimate("values")).otherwise(0).alias(f"{prefix}distinct_values"),
        F.when(some, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias(f"{prefix}median"),
    ]


def compare_days(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per day and column the rows, NULLs, estimated distinct values and median of that day, and with the
    prefix ``week_`` those of the ``days`` dates before it, taken together."""
    own = summaries.select("day", "column_name", "rows", "nulls", *_estimates())
    following = F.explode(F.sequence(F.lit(1), F.lit(days)))
    before = summaries.select(following.alias("later"), "*").withColumn("day", F.date_add("day", F.col("later")))
    # At most ``days`` sketches meet in a group.
    ranks = F.filter(F.collect_list("ranks"), lambda r: r.isNotNull())
    week = before.groupBy("day", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.hll_union_agg("values").alias("values"),
        F.when(
            F.size(ranks) > 0,
            F.aggregate(F.slice(ranks, 2, days), F.get(ranks, F.lit(0)), F.kll_sketch_merge_double),
        ).alias("ranks"),
    )
    week = week.select(
        "day", "column_name", F.col("rows").alias("week_rows"), F.col("nulls").alias("week_nulls"), *_estimates("week_")
    )
    none = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("week_rows", "week_nulls", "week_distinct_values")]
    return own.join(week, ["day", "column_name"], "left").select(*own.columns, *none, "week_median")


def run_compare_log_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a summary of each day of the log, and compare every day with the week before by them."""
    wh = Warehouse(spark, job_dir(spark, "compare_log_days", source_dir))
    return compare_days(wh.write_table("log_day_summaries", day_summaries(read_table(spark, source_dir, "listen_events"))))
