"""Connected components of a graph given as links, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``links`` (columns ``a``, ``b``).

    Each round hangs every node's larger neighbours under its smallest neighbour, then every node's
    smaller neighbours under the smallest of them. Both steps keep components whole and turn them into
    stars in a logarithmic number of rounds. They group by aggregation and join, so that a node with
    very many neighbours is never gathered in one place. Rounds are checkpointed to the shared folder.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        joined = large.join(least, "node")
        edges = checkpointed(joined.select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root"))).where("node <> root").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.union(edges.select("root", "root").distinct())
