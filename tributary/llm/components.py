"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hook(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return (around.where("b > a").join(least, "a")
            .select(F.col("low").alias("a"), "b").distinct())


def _lift(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    sideways = (links.join(least, "b").where("a <> low")
                .select(F.col("low").alias("a"), F.col("a").alias("b")))
    return least.select(F.col("low").alias("a"), "b").union(sideways).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (longs ``a`` and ``b``).

    ``root`` is the smallest node that can be reached.  Links are re-hung on
    ever smaller nodes until every component is a star; each step is a
    pre-aggregated minimum and a join, so no component is gathered in one
    task.  Nodes without links do not appear.  No links: an empty result.
    """
    current = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "links")
    seen = None
    while True:
        # A star forest is a fixed point: the same links, hence the same sums.
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        current = written(_lift(_hook(current)), "links")
    return (current.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .union(current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()))
