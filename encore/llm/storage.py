"""Intermediate tables of the corpus operators.

An operator that reads a result more than once, or iterates, writes it below the shared folder
the cluster names in ``spark.checkpoint.dir`` and reads it back. The lineage ends there, so a
lost executor costs the tasks it was running, and the planner knows the table's true size when
it chooses between a broadcast and a shuffled join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from encore.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a new folder of its own, and read back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
