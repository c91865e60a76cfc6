"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebalance.llm.skew import lookup, saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``edges`` holds pairs (a, b) of numbers in any direction; repeated edges,
    loops and nulls do no harm. Smallest nodes are not listed, nor are nodes without
    an edge. Each round points the neighbours of every node to its smallest
    neighbour, first the larger and then the smaller neighbours, until nothing changes
    (Kiveris et al., Connected Components in MapReduce and Beyond, 2014).
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    now = saved(edges.filter("a <> b").select(a.alias("a"), b.alias("b")).distinct())
    mark = None
    while mark != (mark := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").bitwiseAND(F.lit((1 << 31) - 1)))).first()) and mark[0]:
        ends = now.select(F.col("b").alias("u"), F.col("a").alias("v"), F.lit(1).alias("n")).unionAll(
            now.select(F.col("a").alias("u"), F.col("b").alias("v"), F.lit(0).alias("n"))
        )
        least = saved(ends.groupBy("u").agg(F.min("v").alias("v"), F.sum("n").alias("n")).select(F.col("u").alias("b"), F.least("u", "v").alias("m"), "n"))
        larger = lookup(now, least, "b", "n", "a").select("a", F.col("m").alias("b")).distinct()
        smallest = larger.withColumn("m", F.min("b").over(Window.partitionBy("a")))
        pairs = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        now = saved(smallest.select(F.inline(pairs)).filter("a <> b").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
