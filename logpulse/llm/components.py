"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.shared import Workspace


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (``a, b``); the component is its smallest node.

    Each node's neighbours are linked to its smallest one, in turn those above
    it and those below it, until every node points at its smallest.  The
    number of steps grows with the logarithm of a component's size.
    """
    work = Workspace(links.sparkSession)
    pairs = work.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        above = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(lowest, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("link"))
        after = work.keep(below.select(F.col("link.a").alias("a"), F.col("link.least").alias("b")).where("a <> b").distinct())
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        work.drop(pairs)
        pairs = after
        if state == before:
            break
        before = state
    return pairs.toDF("node", "component").union(pairs.select("b", "b").distinct())
