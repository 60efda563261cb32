"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for all nodes that aren't roots.

    ``edges`` has two long columns ``a`` and ``b``. Nodes are hung under smaller
    neighbours, alternately those above and below them, until every component is
    a star. No node's neighbours are ever gathered in one place.
    """
    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "graph")
    while True:
        both = stars.union(stars.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "graph")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = written(large, "graph")
        least = written(large.groupBy("a").agg(F.min("b").alias("low")), "graph")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        new = written(small.union(least.select("a", F.col("low").alias("b"))).distinct(), "graph")
        # In a star forest no node has two parents and no parent has one.
        parents = new.select(F.col("b").alias("a")).distinct()
        if new.count() == least.count() and new.join(parents, "a", "left_semi").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        stars = new
