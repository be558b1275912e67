"""Packing many small catalog files into few large ones.

A catalog of one tiny file per song makes listing and opening files the slowest part of staging.
The packed copy holds every file's path and body as they are, in path order, so a folder prefix
still touches only neighbouring packed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import job_dir, read_table
from encore.warehouse import Warehouse

# Every packed file but the last holds at least this many bytes of bodies.
LEAST_BYTES = 64 << 20

PACKED = "packed_song_files"
_SCHEMA = "path string, body string, pack long"


def _numbered(files: DataFrame, width: int) -> DataFrame:
    """(path, bytes, pack): the stretch of ``width`` bytes in which a path's body starts, with all
    bodies laid end to end in path order."""
    sizes = files.groupBy("path").agg(
        F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("bytes")
    )
    # The checkpoint fixes the sampled bounds of the ranges.
    ranged = (
        sizes.repartitionByRange("path")
        .select(F.spark_partition_id().alias("part"), "path", "bytes")
        .checkpoint(eager=True)
    )
    parts = ranged.groupBy("part").agg(F.sum("bytes").alias("part_bytes"))
    before = (F.sum("part_bytes").over(Window.orderBy("part")) - F.col("part_bytes")).alias("before")
    within = F.sum("bytes").over(Window.partitionBy("part").orderBy("path")) - F.col("bytes")
    # One row per partition, so this broadcast doesn't grow with the files.
    return ranged.join(F.broadcast(parts.select("part", before)), "part").select(
        "path", "bytes", F.floor((F.col("before") + within) / F.lit(width)).alias("pack")
    )


def pack_song_files(wh: Warehouse, files: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Write the packed copy of (path, body) rows, one Parquet file per pack; returns its rows
    (path, body, pack), which the staging jobs take like those of the original files.

    Packs hold consecutive paths. All but the last hold at least ``least`` bytes, and none would
    reach eight times that without its last body.
    """
    numbered = _numbered(files, 4 * least)
    sizes = numbered.groupBy("pack").agg(F.sum("bytes").alias("pack_bytes")).checkpoint(eager=True)
    count, last = sizes.agg(F.count(F.lit(1)), F.max("pack")).first()
    # After a huge body little of the next stretch may be left; what starts there joins the
    # stretch after it, which is then a full one or the last.
    short = sizes.where((F.col("pack_bytes") < least) & (F.col("pack") < F.lit(last))).select(
        "pack", F.lit(1).alias("shift")
    )
    packs = numbered.join(short, "pack", "left").select(
        "path", (F.col("pack") + F.coalesce("shift", F.lit(0))).alias("pack")
    )
    rows = files.select("path", "body").join(packs, "path").repartition(max(count, 1), "pack")
    folder = wh.write_aside(PACKED, rows.sortWithinPartitions("pack", "path"), "pack")
    wh.publish(PACKED, [folder])
    return wh.spark.read.schema(_SCHEMA).parquet(f"{wh.root}/{folder}")


def packed_ranges(packed: DataFrame) -> DataFrame:
    """Per packed file: the files in it, their bytes, and the first and last path."""
    return packed.groupBy("pack").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("bytes"),
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
    ).drop("pack")


def run_compact_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the packed copy of the catalog files and report what each packed file holds."""
    wh = Warehouse(spark, job_dir(spark, "compact_song_files", source_dir))
    return packed_ranges(pack_song_files(wh, read_table(spark, source_dir, "song_files")))
