"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots themselves.

    ``root`` is the smallest node that can be reached. Alternates large-star and
    small-star steps (Kiveris et al., 2014) until the links are stars around
    their roots. Each node's smallest neighbour comes from an aggregation that is
    joined back, so a hub with very many links is never gathered in one task.
    """
    links = work.keep(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while seen != (seen := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 65521)).first()):
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a")
        links = work.keep(small.select("a", "low").union(small.filter("b <> low").select("b", "low")).toDF("a", "b").distinct())
    return links.toDF("node", "root")
