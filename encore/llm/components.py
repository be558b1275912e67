"""Connected components of an undirected graph, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every end of the (a, b) edges; component is its least node.

    Each round gives a node the least label among its neighbours' and then the label of that
    label, so long chains halve. Rounds go on until nothing changes. Aggregations combine before
    the shuffle, so a node with very many edges costs one row per task.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = written(
        both.union(both.select("other", "node")).where("node <> other").distinct(), "edges"
    )
    labels = written(
        both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels"
    )
    while True:
        near = both.join(
            labels.select(F.col("node").alias("other"), F.col("component").alias("near")), "other"
        ).select("node", "near")
        least = (
            near.union(labels.select("node", "component")).groupBy("node").agg(F.min("near").alias("near"))
        )
        jumped = least.join(
            labels.select(F.col("node").alias("near"), F.col("component").alias("far")), "near", "left"
        ).select("node", F.least("near", "far").alias("new"))
        changed = written(jumped.join(labels, "node"), "labels")
        labels = changed.select("node", F.col("new").alias("component"))
        if changed.where("new <> component").isEmpty():
            return labels
