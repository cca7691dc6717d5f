"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and root for every node in ``links`` (columns a and b); root is the smallest node that links lead to.

    Each round takes the smallest root among a node's neighbours and then the root's own root, so the number of rounds
    grows with the logarithm of the longest path. Rounds are written to shared storage.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = written(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")).select("node", "root"), "roots")
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        new = written(nearer.join(above, "next").select("node", F.least("next", "top").alias("root"), (F.col("old") > F.least("next", "top")).alias("moved")), "roots")
        roots = new.select("node", "root")
        if not new.where("moved").limit(1).count():
            return roots
