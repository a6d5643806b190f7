"""Connected components of a graph that is kept in DataFrames throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.tables import release, stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from edges ``a``, ``b`` (in any direction).

    Each round takes the smallest component among a node's neighbours and then
    that component's own, so long chains shorten quickly. Rounds are written to
    the shared folder. Nodes without edges do not appear.
    """
    edges = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    found = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        around = edges.join(found, edges.b == found.node).groupBy("a").agg(F.min("component").alias("near"))
        nearer = found.join(around, found.node == around.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        up = found.select(F.col("node").alias("near"), F.col("component").alias("above"))
        step = stored(nearer.join(up, "near").select("node", F.least("near", "above").alias("component"), (F.least("near", "above") < F.col("old")).alias("moved")))
        found = step.drop("moved")
        if step.where("moved").isEmpty():
            release(edges)
            return found
