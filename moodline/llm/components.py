"""Connected components of links, by joins and smallest neighbours only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.tables import Scratch


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or only links to larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Each turn ties the larger neighbours of a node to its smallest one, then the
    node itself and the rest, until every component is a star. No list of
    neighbours is ever built, and the number of turns grows with the logarithm
    of the longest path.
    """
    tables = Scratch(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lowest = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = tables.write(down.union(lowest.select("a", "least")).distinct(), "links")
        tables.drop("links", keep_last=True)
        if _all_stars(edges):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
