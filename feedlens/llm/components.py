"""Connected components of a graph of links, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.corpus import written


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them.

    With ``larger``, only neighbours above the node move; otherwise the node and
    those below it do.  Nodes with very many neighbours only send a minimum.
    """
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.where("b > a") if larger else both
    tied = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        tied = tied.unionAll(least.select("a", F.col("m").alias("b")))
    return tied.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; other nodes are their own component."""
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                    "links")
    before = None
    while True:
        links = written(_to_smallest(_to_smallest(links, True), False), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
