"""Connected components of a link table, without gathering links anywhere.

Alternating star steps: each node's larger neighbours are linked to its smallest one, then each
node and its smaller neighbours are. Both steps keep the components and shorten the paths, until
every node is linked to the smallest of its component. The links are saved after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.text_tables import saved


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` but the smallest of each component.

    ``root`` is that smallest node. Order and repeats of links don't matter; links from a node to
    itself and links with a null are ignored.
    """
    now = saved(_larger_first(links), "links")
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_smallest(both).filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        near = _to_smallest(_larger_first(stars))
        now = saved(_larger_first(near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                  .unionByName(near.select("a", F.col("low").alias("b")))), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _larger_first(links: DataFrame) -> DataFrame:
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Add to each link ``a, b`` the smallest of ``a`` and all nodes linked to it, as ``low``."""
    return links.join(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "a")
