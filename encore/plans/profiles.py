"""What the staging tables hold, column by column: the facts behind a schema's types and widths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans.estimates import distinct_estimate
from encore.plans.star import log_and_catalog
from encore.session import job_dir
from encore.tables import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS, TableSpec
from encore.warehouse import Warehouse


def profile(table: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per column of ``spec``, from one pass over the table.

    Counts of rows, NULLs and empty strings, widths in UTF-8 bytes and ranges are exact; distinct
    values are estimated by a sketch, so no column's values are shuffled.
    """

    def facts(field: T.StructField):
        c = F.col(field.name)
        text = isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("nulls"),
            (F.count_if(c == "") if text else F.lit(0)).cast("long").alias("empty"),
            F.coalesce(distinct_estimate(c.cast("string")), F.lit(0)).cast("long").alias("distinct_values"),
            (F.max(F.octet_length(c)) if text else F.lit(None)).cast("long").alias("max_bytes"),
            (F.lit(None) if text else F.min(c)).cast("double").alias("min_value"),
            (F.lit(None) if text else F.max(c)).cast("double").alias("max_value"),
        )

    columns = table.agg(F.array(*[facts(f) for f in spec.schema]).alias("columns"))
    return columns.select(F.inline("columns"))


def describe_tables(wh: Warehouse) -> DataFrame:
    """Schema, NOT NULL columns, widths in bytes and number of rows of every table."""
    reports = [
        wh.read(spec).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.name).alias("table_name"),
            F.array(*[F.lit(c) for c in spec.columns]).alias("columns"),
            F.array(*[F.lit(f.dataType.simpleString()) for f in spec.schema]).alias("types"),
            F.array(*[F.lit(c) for c in spec.columns if c in spec.not_null])
            .cast("array<string>")
            .alias("required"),
            F.array(*[F.lit(spec.width(c)).cast("int") for c in spec.columns]).alias("widths"),
            "rows",
        )
        for spec in ALL_TABLES
    ]
    described = reports[0]
    for report in reports[1:]:
        described = described.unionByName(report)
    return described


# Runnable jobs over a folder of staged tables -------------------------------------------


def run_profile_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = log_and_catalog(spark, source_dir)
    return profile(events, STAGING_EVENTS).unionByName(profile(catalog, STAGING_SONGS))


def run_create_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the tables that are missing beside the staged log and catalog, and describe all."""
    wh = Warehouse(spark, job_dir(spark, "create_star_tables", source_dir))
    staged = {STAGING_EVENTS.name: "listen_events", STAGING_SONGS.name: "song_catalog"}
    wh.publish_together({name: [f"{source_dir}/{table}.parquet"] for name, table in staged.items()})
    wh.create_tables()
    return describe_tables(wh)
