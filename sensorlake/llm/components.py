"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """Rows of (node, center) for every node of ``links`` (a, b); center is the smallest node of its component.

    Each step points the larger neighbours of every node, then the smaller
    ones, at the smallest node around. Steps grow with the logarithm of the
    component's size; a node with many links is reduced before the shuffle.
    """
    edges = written(_down(links), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, both.where(F.col("b") > F.col("a")))
        down = written(_down(edges), "links")
        edges = written(_down(_star(down, down).unionByName(
            down.groupBy("a").agg(F.min("b").alias("b")))), "links")
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("center")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("center"))).distinct()
        state = found


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(around: DataFrame, moved: DataFrame) -> DataFrame:
    """Point ``b`` of every row of ``moved`` at the smallest of ``a`` and the nodes that ``around`` links to it."""
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return moved.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
