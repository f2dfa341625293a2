"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.work_tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Large and small stars take turns: each node's neighbours are linked to the smallest of them,
    first the larger ones, then the smaller ones, until every node is linked to its component only.
    """
    edges, before = written(_down(links), "links"), None
    while (state := edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _down(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").union(least.select("a", "least")).toDF("a", "b")
        edges = written(_down(small), "links")
    return edges.toDF("node", "component").union(edges.select("b", "b")).distinct()


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
