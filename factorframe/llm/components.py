"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.scratch import written


def _outward(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.union(links.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("m").alias("u"), "v").where("u < v")


def _inward(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("v").agg(F.min("u").alias("m"))
    moved = links.join(least, "v").where("u > m").select(F.col("m").alias("u"), F.col("u").alias("v"))
    return moved.union(least.select(F.col("m").alias("u"), "v")).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node.

    ``links`` has two long columns, the ends of each link; repeats and
    self-links are harmless. Returns (node, component). Alternates two
    re-linking steps until every component is a star around its smallest
    node; the number of rounds grows with the logarithm of the longest path.
    """
    first, second = links.columns
    start = links.select(F.least(first, second).alias("u"), F.greatest(first, second).alias("v"))
    links = written(start.where("u < v").distinct(), "links")
    state = _state(links)
    while state[0]:
        links = written(_inward(_outward(links)), "links")
        if (now := _state(links)) == state:
            break
        state = now
    return links.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        links.select("u", "u").distinct())
