"""Connected components of a link table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.sources.store import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Both keep the
    graph connected and turn it into stars around the smallest nodes in a
    logarithmic number of steps, even for long chains.  Links with a null end
    and links of a node to itself are ignored.
    """
    shared_dir(links.sparkSession)

    def tidy(rows: DataFrame) -> DataFrame:
        return rows.where("high > low").distinct()

    stars = tidy(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a <> b")).checkpoint()
    before = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        both = stars.select(F.col("high").alias("x"), F.col("low").alias("y")).union(stars.select("low", "high"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = tidy(both.where("y > x").join(least, "x").select(F.col("y").alias("high"), F.col("m").alias("low")))
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        handed = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("m").alias("low"))
        stars = tidy(handed).checkpoint()
    roots = stars.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
