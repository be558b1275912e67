"""Readers of raw deliveries stored as files.

The event log arrives as JSON-lines files (``log_data/YYYY/MM/YYYY-MM-DD-events-NNN.json``)
and the catalog as one JSON object per file (``song_data/A/B/C/TR....json``), both in nested
folders. These readers turn a folder into the same row shapes the staging jobs take:
``(path, line_no, line)`` for log lines and ``(path, body)`` for catalog files.

Both read every file below the folder at any depth (``recursiveFileLookup``); without it
Spark would silently skip nested files. Pointing the reader at a deeper folder loads a subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Tasks that read whole files, for each core.
READERS_PER_CORE = 16


def _whole_files(spark: SparkSession, folder: str, glob: str | None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # text() resets wholetext to its own default, so it is passed here, not as an option.
    return reader.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value"
    )


def read_log_lines(spark: SparkSession, folder: str, glob: str | None = "*.json") -> DataFrame:
    """One row per line of every log file below ``folder``: path, 1-based line_no, line.

    Files are read line by line in splits, so a large delivery spreads over many tasks.
    Exact line numbers come from the splits: the lines of one split are consecutive within
    its partition, so a line's position in its split is its row id minus the split's first
    row id, and the lines before the split are the sum of the earlier splits' counts (a
    small table, one row per split). A final line ending does not make an extra empty line.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Only a line feed ends a line; a carriage return is white space to JSON.
    lines = reader.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("path", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("path").orderBy("_split")
    offsets = splits.select(
        "path",
        "_split",
        "_first",
        (F.sum("_lines").over(earlier) - F.col("_lines")).alias("_before"),
    )
    # Sent to every task, ``offsets`` has a row for each split that Spark's driver lists anyway; otherwise
    # the whole text would be shuffled to be numbered.
    return lines.join(F.broadcast(offsets), ["path", "_split"]).select(
        "path",
        (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int").alias("line_no"),
        "line",
    )


def read_song_files(spark: SparkSession, folder: str, glob: str | None = "*.json") -> DataFrame:
    """One row per catalog file below ``folder``: path and the whole text as ``body``.

    Spark plans a task for every few small files, which costs more than reading them. So a bounded
    number of tasks reads all files, and the texts are dealt out anew by their real size.
    """
    readers = READERS_PER_CORE * spark.sparkContext.defaultParallelism
    # Spark drops a coalesce that a repartition follows directly; the renaming keeps them apart.
    files = _whole_files(spark, folder, glob).coalesce(readers).select("path", F.col("value").alias("body"))
    return files.repartition("path")


def below_prefix(files: DataFrame, prefix: str, path_col: str = "path") -> DataFrame:
    """Rows whose path lies below the folder ``prefix`` at any depth.

    ``'song_data/A/A'`` takes ``song_data/A/A/A/...`` and ``song_data/A/A/B/...`` but not
    ``song_data/A/AB/...``; matching is exact and case-sensitive.
    """
    folder = prefix.rstrip("/") + "/"
    return files.filter(F.col(path_col).startswith(folder))
