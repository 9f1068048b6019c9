"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.session import checkpoint_root


def _toward_minimum(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: tie each node's neighbours to the smallest node it knows.

    ``links`` holds (a, b) with a > b.  Seen both ways, larger neighbours move
    to the node's minimum; seen one way, the smaller ones and the node itself do.
    """
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("least"))
    joined = seen.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        )).alias("link")).select("link.a", "link.b").where("a <> b")
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node reachable from it.

    ``links`` has two columns of one type that has an order; direction, repeats, nulls and self-links
    do not matter.  Large-star and small-star steps alternate until nothing
    moves, which takes a number of steps logarithmic in the longest chain.
    Every step is two shuffles of the links and ends in a checkpoint, so a
    lost executor costs one step at most.

    Returns (node, component); nodes without a link to another are absent.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull())
        .toDF("a", "b", "whole").where("whole and a <> b").select("a", "b").distinct().checkpoint()
    )
    mark = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now[0] == 0 or now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now
        links = _toward_minimum(links, both_ways=True).checkpoint()
        links = _toward_minimum(links, both_ways=False).checkpoint()
