"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def _linked(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller."""
    return edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")) \
        .where("node <> other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node points to one root that points nowhere."""
    uses = edges.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).unionAll(
        edges.select(F.col("other").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    unsettled = uses.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")) \
        .where("out > 1 or (out = 1 and into = 1)")
    return unsettled.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (node, other) that is not itself the
    smallest of its component; component is that smallest node.

    Large-star and small-star steps alternate until every node points to its root,
    after a number of rounds that grows with the logarithm of the graph. Minima are
    aggregated before they move, so a node with very many links burdens no single task.
    """
    edges = written(_linked(edges))
    while not _is_star_forest(edges):
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        nearest = both.groupBy("node").agg(F.min("other").alias("root"))
        large = both.join(nearest, "node").where("other > node").select(
            F.col("other").alias("node"), F.least("root", "node").alias("other"))
        large = written(_linked(large))
        roots = large.groupBy("node").agg(F.min("other").alias("root"))
        small = large.join(roots, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        edges = written(_linked(small.unionAll(roots.withColumnRenamed("root", "other"))))
    return edges.withColumnRenamed("other", "component")
