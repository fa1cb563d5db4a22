"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.session import cut_lineage


def _towards(links: DataFrame) -> DataFrame:
    """Each link once, as (a, b) from its greater end to its smaller one."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b"
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Links every greater neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return _towards(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _towards(moved.union(lowest.select("a", F.col("low").alias("b"))))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(a, b): every linked node but the smallest of its component, and that smallest node.

    ``links`` has numeric columns a and b. Large and small stars alternate until
    each component is one star, after a number of rounds that grows with the
    logarithm of its size. A round is written to the shared checkpoint folder.
    """
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    links = cut_lineage(_towards(links))
    before = None
    while (now := links.select(state).first()[0]) != before:
        before = now
        links = cut_lineage(_small_star(_large_star(links)))
    return links
