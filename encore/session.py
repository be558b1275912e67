"""Session helpers: where jobs keep written tables and checkpoints, and how tables are read.

Every job that writes (staging tables, star tables, stream checkpoints) writes below the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors,
so written tables and reliable checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from encore import __version__


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without one, a new temporary folder takes its place. On a cluster a job
    must not fall back to a machine-local folder, so there it raises.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for one job's tables and checkpoints.

    Runs over the same source reuse the folder (so reruns and restarts find their state);
    different sources never share one.
    """
    # The version keeps state written by an older release (stream checkpoints, say) from
    # being resumed by code that reads it differently.
    parts = [shared_dir(spark), f"encore-{__version__}", job]
    if source is not None:
        parts.append(hashlib.sha1(source.encode("utf-8")).hexdigest()[:12])
    return "/".join(parts)


def run_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A new folder below the job's own, for a run that must start from nothing."""
    return f"{job_dir(spark, job, source)}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``source_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
