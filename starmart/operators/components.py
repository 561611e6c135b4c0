"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (a, b); a component is its smallest node.

    Alternates two steps until every component is a star: each node links its
    larger neighbours to its smallest neighbour, then its smaller ones and
    itself.  Rounds grow with the logarithm of a component's size.  Nodes may
    be of any type that has an order.  Links of a node to itself and repeated
    links are fine.

    Each step is an aggregate and a join, so no node's neighbours are
    gathered.  The aggregate is stored before the join, which lets Spark
    split the links of a node that has very many.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    while not _all_stars(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")))
            .distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node that links to a smaller one has no other link."""
    proper = edges.where("u != v")
    ends = (proper.select(F.col("u").alias("node"), F.lit(True).alias("larger"))
            .unionByName(proper.select(F.col("v").alias("node"), F.lit(False).alias("larger"))))
    return (ends.groupBy("node").agg(F.max("larger").alias("larger"), F.count("*").alias("n"))
            .where("larger AND n > 1").isEmpty())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
    return both.where("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = materialize(edges.groupBy("u").agg(F.min("v").alias("m")))
    joined = edges.join(least, "u")
    return (joined.select(F.greatest("v", "m").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))))
