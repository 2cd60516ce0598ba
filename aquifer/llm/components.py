"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifer.session import stage


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node that each linked node reaches.

    Each pass hangs every node's larger neighbours, then its smaller ones, under
    its smallest neighbour, until each component is a star around its smallest
    node. Minima combine before the shuffle, so a node with very many links
    costs no more than others. Rows with a null end are ignored.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    known = links.where(F.col(left) != F.col(right))
    current = stage(known.select(high.alias("node"), low.alias("component")).distinct(), "links")
    before = None
    while (now := _summary(current)) != before:
        before = now
        current = stage(_hang_smaller(_hang_larger(current)), "links")
    roots = current.select(F.col("component").alias("node"), "component").distinct()
    return current.unionByName(roots)


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
    return (
        both.where("component > node")
        .join(lowest, "node")
        .select(F.col("component").alias("node"), F.least("node", "lowest").alias("component"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("component").alias("lowest"))
    others = links.join(lowest, "node").where("component > lowest")
    return lowest.select("node", F.col("lowest").alias("component")).unionByName(
        others.select(F.col("component").alias("node"), F.col("lowest").alias("component"))
    ).distinct()


def _summary(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links: equal when a pass changed nothing."""
    mark = F.xxhash64("node", "component")
    return tuple(links.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 20))).first())
