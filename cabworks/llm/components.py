"""Connected components of a large graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabworks.llm.staging import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node connected to it.

    In each step a node takes the smallest root among its neighbours' and then that
    root's own root, so chains shorten quickly. Every step is written to shared
    storage. Nothing but a yes or no reaches the driver.
    """
    both = stage.write(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    roots = stage.write(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")))
    while True:
        offered = (both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("offer"))
                   .withColumnRenamed("a", "node"))
        lower = roots.join(offered, "node", "left").select(
            "node", F.col("root").alias("old"), F.least("root", "offer").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = stage.write(lower.join(above, "next", "left").select(
            "node", "old", F.least("next", F.coalesce("above", "next")).alias("root")))
        roots = moved.select("node", "root")
        if moved.where("old != root").isEmpty():
            return roots
