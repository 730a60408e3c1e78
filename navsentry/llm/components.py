"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.llm.frames import settle


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each linked node is connected to.

    ``links`` has the columns ``a`` and ``b`` (numbers).  In every round a node takes the smallest root among its
    neighbours and then its root's root, so that long chains shrink as fast as wide groups.
    """
    both = settle(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .filter("a != b").distinct())
    roots = settle(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("root")))
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = settle(roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        above = lower.select(F.col("node").alias("root"), F.col("root").alias("top"))
        found = settle(lower.join(above, "root").select("node", "old", F.col("top").alias("root")))
        roots = found.select("node", "root")
        if found.filter("old != root").isEmpty():
            return roots
