"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it is connected to) for
    every node of the links in columns ``a`` and ``b``.

    In each round, every node ties itself and its neighbours to the smallest
    node among them, which keeps connections and at least halves distances;
    it ends when the links are stars.  Links stay distributed, and there are
    never more of them than links and nodes at first.
    """
    links = stored(links.filter("a != b").distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        tied = both.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(tied.filter("a != b").distinct())
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select("b", "b").distinct()))
