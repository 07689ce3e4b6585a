"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.session import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links(a, b)`` that has a link to
    another node; ``root`` is the smallest node that can be reached.

    Alternates two steps until every component is a star around its smallest
    node: larger neighbours move to a node's smallest neighbour, then smaller ones
    do. Minima are combined before each shuffle and written after each round, so a
    node with very many links costs no task more than its share. Null links and
    links of a node to itself are ignored; an empty table gives an empty result.
    """
    stars = written(spark, links.filter("a != b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    while not _is_stars(stars):
        both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            stars.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        low = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.filter("other > node").join(low, "node").select(F.col("other").alias("hi"), F.col("m").alias("lo"))
        large = written(spark, large.distinct(), "links")
        low = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(low, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = written(spark, small.union(low.select("hi", F.col("m").alias("lo"))).distinct(), "links")
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())


def _is_stars(stars: DataFrame) -> bool:
    """True if no node is both a centre and a leaf, or a leaf of two centres."""
    roles = stars.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        stars.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.filter("up > 1 or up = 1 and down = 1").isEmpty()
