"""Data-quality checks of the star: declared constraints that Parquet does not enforce.

* ``column_violations``: NULLs in NOT NULL columns and text wider than its column, the
  reasons a load is rejected. One aggregation pass per table.
* ``null_counts``: rows with NULL per NOT NULL column, zeros included.
* ``duplicate_keys``: every key value held by more than one row.
* ``orphan_counts``: foreign-key values without a parent row.
* ``run_checks`` / ``assert_checks``: ordered SQL checks comparing the first cell of each
  result with an expected value, stopping at the first mismatch.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.tables import TableSpec

log = logging.getLogger(__name__)


def _unpivot(df: DataFrame, ids: list[str], names: list[str], var: str, val: str) -> DataFrame:
    return df.unpivot(ids, names, var, val)


def _violation_counts(spec: TableSpec) -> list[tuple[str, str, F.Column]]:
    counts = [(c, "null", F.count_if(F.col(c).isNull())) for c in spec.not_null]
    if spec.check_widths:
        for c in spec.columns:
            width = spec.width(c)
            if width is not None:
                counts.append((c, "too_wide", F.count_if(F.octet_length(c) > F.lit(width))))
    return counts


def validation_metrics(spec: TableSpec) -> list[F.Column]:
    """Aggregates that count a batch's rows and each constraint it breaks: named ``rows`` and
    ``n0``, ``n1``, ... in the order of the spec's checks. Usable in ``agg`` or ``observe``."""
    return [F.count(F.lit(1)).alias("rows")] + [
        expr.alias(f"n{i}") for i, (_, _, expr) in enumerate(_violation_counts(spec))
    ]


def read_metrics(spec: TableSpec, metrics) -> tuple[int, list[tuple[str, str, int]]]:
    """(rows, violations) from the values of ``validation_metrics``."""
    found = [
        (c, p, metrics[f"n{i}"])
        for i, (c, p, _) in enumerate(_violation_counts(spec))
        if metrics[f"n{i}"]
    ]
    return metrics["rows"], found


def validate(df: DataFrame, spec: TableSpec) -> tuple[int, list[tuple[str, str, int]]]:
    """(rows, violations) of a batch in one aggregation pass: every (column, problem, rows)
    with rows > 0. Only one row of counts comes back to the driver."""
    return read_metrics(spec, df.agg(*validation_metrics(spec)).first().asDict())


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows ``(table_name, column_name, problem, rows)`` for every column and problem that
    occurs: ``'null'`` in a NOT NULL column, ``'too_wide'`` for text longer than the
    column's width in UTF-8 bytes. No violations gives no rows. One aggregation pass."""
    counts = _violation_counts(spec)
    if not counts:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, problem string, rows bigint"
        )
    totals = df.agg(*[expr.alias(f"n{i}") for i, (_, _, expr) in enumerate(counts)])
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"),
                             F.col(f"n{i}").cast("long").alias("rows"))
                    for i, (c, p, _) in enumerate(counts)
                ]
            )
        ).alias("v")
    ).select("v.*")
    return stacked.filter(F.col("rows") > 0).select(
        F.lit(spec.name).alias("table_name"), "column_name", "problem", "rows"
    )


def row_problems(spec: TableSpec):
    """A column naming the first constraint a row breaks, NULL for a valid row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in spec.not_null]
    if spec.check_widths:
        for c in spec.columns:
            width = spec.width(c)
            if width is not None:
                checks.append(
                    F.when(F.octet_length(c) > F.lit(width), F.lit(f"{c} over {width} bytes"))
                )
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def split_valid(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(rows meeting the spec, rows breaking it with a ``problem`` column)."""
    marked = df.withColumn("_problem", row_problems(spec))
    valid = marked.filter(F.col("_problem").isNull()).drop("_problem")
    invalid = marked.filter(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "problem")
    return valid, invalid


def null_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for every NOT NULL column, in one pass."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in spec.not_null]
    )
    return _unpivot(counts, [], list(spec.not_null), "column_name", "null_rows").select(
        F.lit(spec.name).alias("table_name"), "column_name", "null_rows"
    )


def _as_text(df: DataFrame, c: str) -> F.Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.substring(F.col(c).cast("string"), 1, 19)
    else:
        text = F.col(c).cast("string")
    return F.coalesce(text, F.lit("NULL"))


def duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, key_value, rows)`` for every key value held by more than one row.
    The key is written as text joined by ``'|'``, NULL as ``'NULL'``."""
    key_text = F.concat_ws("|", *[_as_text(df, c) for c in spec.key])
    return (
        df.groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(spec.name).alias("table_name"), key_text.alias("key_value"), "rows")
    )


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row ``(orphan_rows, null_rows)``: child rows whose non-NULL value is absent from
    the parent column, and child rows with NULL there.

    The child is first reduced to its distinct values with their row counts (a map-side
    combined aggregate), so the anti join moves one row per value, not one per child row.
    """
    values = child.groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    parents = (
        parent.select(F.col(parent_col).alias("_v"))
        .filter(F.col("_v").isNotNull())
        .distinct()
        .withColumn("_parent", F.lit(True))
    )
    marked = values.join(parents, "_v", "left")
    orphan = F.col("_v").isNotNull() & F.col("_parent").isNull()
    return marked.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("null_rows"),
    )


@dataclass(frozen=True)
class Check:
    """A SQL query whose first cell is expected to equal ``expected``."""

    sql: str
    expected: object


class CheckFailed(ValueError):
    def __init__(self, position: int, expected, actual):
        super().__init__(f"data quality check {position} failed: expected {expected!r}, got {actual!r}")
        self.position = position
        self.expected = expected
        self.actual = actual


# The two standard checks of a songplays load. As written they count non-NULL keys among
# rows whose key is NULL, so they cannot fail; null_counts is the check that can.
STANDARD_CHECKS = (
    Check("SELECT COUNT(session_id) FROM songplays WHERE session_id IS NULL", 0),
    Check("SELECT COUNT(songplay_id) FROM songplays WHERE songplay_id IS NULL", 0),
)


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame] | None = None,
) -> tuple[DataFrame, CheckFailed | None]:
    """Run ``checks`` in order against ``tables`` (registered as temporary views).

    Returns a report ``(position, expected, actual, passed)`` with one row per check run,
    ending at the first failure, and that failure (or None). A check whose query returns no
    rows fails with actual NULL. Only each check's first cell comes back to the driver.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    report, failure = [], None
    for position, check in enumerate(checks):
        first = spark.sql(check.sql).first()
        actual = None if first is None else first[0]
        passed = first is not None and actual == check.expected
        log.info("check %d: expected %r, got %r", position, check.expected, actual)
        report.append((position, check.expected, actual, passed))
        if not passed:
            failure = CheckFailed(position, check.expected, actual)
            break
    df = spark.createDataFrame(
        report, "position int, expected bigint, actual bigint, passed boolean"
    )
    return df, failure


def assert_checks(spark: SparkSession, checks: Sequence[Check], tables=None) -> DataFrame:
    """As ``run_checks``, but raise ``CheckFailed`` naming the first failing check."""
    report, failure = run_checks(spark, checks, tables)
    if failure is not None:
        raise failure
    return report
