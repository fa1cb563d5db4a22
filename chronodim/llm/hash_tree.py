"""Sharding by a weighted hash tree of regions, racks and shards.

A key descends from the root. At every level each child draws an exponential
variate from the hash of key and child, divided by the child's weight, and the
smallest draw wins, so a child receives keys in proportion to its weight. A
draw depends on nothing but its own child: when weights change, keys move only
into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.rows import column, packed, unpacked


@dataclass(frozen=True)
class Leaf:
    """One shard and its place in the tree; region and rack ids are unique in the tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Leaf]:
    """``regions`` with ``racks`` each, ``shards`` on every rack, numbered from 0."""
    return [
        Leaf(n // (racks * shards), n // shards, n) for n in range(regions * racks * shards)
    ]


def with_new_region(tree: Sequence[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard in a region of its own.

    No other subtree changes weight, so keys move only into the new shard.
    """
    fresh = [max(level) + 1 for level in zip(*((t.region, t.rack, t.shard) for t in tree))]
    return [*tree, Leaf(*fresh, weight)]


def _children(tree: Sequence[Leaf]) -> list[dict[int, dict[int, float]]]:
    """Per level, the children of each parent with the summed weights below them."""
    levels: list[dict[int, dict[int, float]]] = [{}, {}, {}]
    for leaf in tree:
        if leaf.weight <= 0:
            continue
        path = (0, leaf.region, leaf.rack, leaf.shard)
        for level, found in enumerate(levels):
            below = found.setdefault(path[level], {})
            below[path[level + 1]] = below.get(path[level + 1], 0.0) + leaf.weight
    return levels


def _draw(key: Column, level: int) -> Callable[[Column], Column]:
    """Draws for the children of a level: exponential, the smaller the heavier the child."""

    def draw(c: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), c["child"]), 11)
        uniform = (bits + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.ln(uniform) / c["weight"]).alias("draw"), c["child"].alias("child"))

    return draw


def place(key: Column, tree: Sequence[Leaf]) -> Column:
    """The shard of ``key`` in ``tree``; a null key is a key like any other."""
    at = F.lit(0)
    for level, parents in enumerate(_children(tree)):
        table = F.create_map(
            *(
                part
                for parent, below in parents.items()
                for part in (
                    F.lit(parent),
                    F.array(
                        *(
                            F.struct(F.lit(child).alias("child"), F.lit(weight).alias("weight"))
                            for child, weight in below.items()
                        )
                    ),
                )
            )
        )
        at = F.array_min(F.transform(F.element_at(table, at), _draw(key, level)))["child"]
    return at


def assign_shards(
    df: DataFrame,
    key: str,
    tree: Sequence[Leaf],
    grown: Sequence[Leaf] | None = None,
    rows_per_run: int = 100_000,
) -> DataFrame:
    """Each row with its ``shard``, its ``slot`` there and, for tree ``grown``, ``grown_shard``.

    Slots count from 0 without gaps in every shard. They are numbered in short
    runs that start where the runs before them end, so no task sorts a whole shard.

    Rows with equal keys, null included, share a shard and get slots in the order
    of their hashes; fully equal rows get consecutive slots. An empty table stays
    empty. Input columns named like a result are replaced.
    """
    runs = max(8, math.ceil(df.count() / len(tree) / rows_per_run))
    every = F.xxhash64(*(column(c) for c in df.columns))
    placed = packed(
        df,
        id=column(key),
        shard=place(column(key), tree),
        grown_shard=place(column(key), grown) if grown else F.lit(None).cast("int"),
        order=every,
        run=F.pmod(every, F.lit(runs)),
    )
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "run")
        .agg(F.count("*").alias("n"))
        .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "run").orderBy("id", "order")
    numbered = placed.join(starts, ["shard", "run"]).withColumn(
        "slot", F.col("start") + F.row_number().over(within) - 1
    )
    return unpacked(numbered, df.columns, "shard", "slot", "grown_shard")
