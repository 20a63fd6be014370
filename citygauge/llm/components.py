"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .support import stage


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and itself.

    With ``larger_only`` the neighbours above the node are moved, else the node
    and the neighbours below it. The minimum is aggregated before the join, so a
    node with many links costs no more than its links.
    """
    both = links.select("a", "b")
    if larger_only:
        both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(lowest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest reachable node.

    Rounds grow with the logarithm of the longest chain. Links with a null end
    or from a node to itself say nothing and are ignored.
    """
    links = stage(links.select("a", "b").where("a != b").distinct(), "components")
    before = _state(links)
    while before[0]:
        links = stage(_stars(_stars(links, True), False), "components")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
