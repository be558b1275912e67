"""Quality jobs over a freshly built star: NOT NULL and width violations, duplicate keys,
orphaned foreign keys, and the standard check suite."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.quality import (
    STANDARD_CHECKS,
    duplicate_keys,
    null_counts,
    orphan_counts,
    run_checks,
)
from encore.plans.star import Star, build_star, log_and_catalog
from encore.session import job_dir
from encore.tables import STAR
from encore.warehouse import Warehouse

log = logging.getLogger(__name__)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def star_null_counts(star: Star) -> DataFrame:
    tables = star.tables()
    return _union([null_counts(tables[s.name], s) for s in STAR])


def star_duplicate_keys(star: Star) -> DataFrame:
    tables = star.tables()
    return _union([duplicate_keys(tables[s.name], s) for s in STAR])


def star_references(star: Star) -> DataFrame:
    tables = star.tables()
    frames = []
    for spec in STAR:
        for fk in spec.references:
            counts = orphan_counts(
                tables[spec.name], fk.column, tables[fk.parent], fk.parent_column
            )
            frames.append(
                counts.select(
                    F.lit(f"{spec.name}.{fk.column}").alias("child"),
                    F.lit(f"{fk.parent}.{fk.parent_column}").alias("parent"),
                    "orphan_rows",
                    "null_rows",
                )
            )
    return _union(frames)


def _star(spark: SparkSession, source_dir: str) -> Star:
    events, catalog = log_and_catalog(spark, source_dir)
    return build_star(events, catalog)


def run_enforce_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what stops each star table from loading, and load only the clean ones."""
    star = _star(spark, source_dir)
    wh = Warehouse(spark, job_dir(spark, "enforce_columns", source_dir))
    tables = star.tables()
    found = []
    for spec in STAR:
        result = wh.load(spec, tables[spec.name], "replace")
        log.info("%s loaded=%s", spec.name, result.loaded)
        found += [(spec.name, *violation) for violation in result.violations]
    return spark.createDataFrame(
        found, "table_name string, column_name string, problem string, rows bigint"
    )


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_null_counts(_star(spark, source_dir))


def run_check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_duplicate_keys(_star(spark, source_dir))


def run_check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphans per foreign key. The fact, which has several, is written once and read back."""
    star = _star(spark, source_dir)
    wh = Warehouse(spark, job_dir(spark, "check_references", source_dir))
    return star_references(replace(star, songplays=wh.write_table("songplays", star.songplays)))


def run_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the standard checks on the built fact; the report ends at the first failure,
    which is also raised."""
    star = _star(spark, source_dir)
    report, failure = run_checks(spark, STANDARD_CHECKS, {"songplays": star.songplays})
    if failure is not None:
        raise failure
    return report


__all__ = [
    "run_check_not_null",
    "run_check_references",
    "run_check_suite",
    "run_check_unique",
    "run_enforce_columns",
    "star_duplicate_keys",
    "star_null_counts",
    "star_references",
]
