"""Connected components of a large graph, with no vertex's edges gathered in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.storage import keep


def components(edges: DataFrame, job: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges``.

    ``edges`` has bigint columns ``a`` and ``b`` in any direction.  Each round joins every
    node to the smallest node among its neighbours, so paths shorten like a folded rope and
    the rounds grow with the logarithm of the longest one.  Minima are combined before the
    shuffle.  Each round is written to shared storage, which also cuts the lineage.  Nodes
    with no edge but to themselves are their own component; null ends are ignored.
    """
    edges = keep(edges.where("a is not null and b is not null")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        # Each neighbour above the node, and the node itself, hang on the smallest one.
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lowest)
        new = keep(small.where("a >= b").distinct(), job)
        if _is_star(new):
            return new.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        edges = new


def _is_star(edges: DataFrame) -> bool:
    """Every node hangs on one node, which hangs on itself alone."""
    joined = edges.where("a <> b")
    inner = joined.select(F.col("b").alias("a")).distinct().join(joined, "a", "left_semi")
    return inner.isEmpty() and joined.groupBy("a").count().where("count > 1").isEmpty()
