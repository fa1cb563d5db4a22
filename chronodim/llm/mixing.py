"""Mixing sources to target weights by capped water-filling.

Every source receives words in proportion to its weight until it reaches the
largest number of epochs; what it can't take is shared among the rest by weight.
A source's documents are then repeated whole, and a seeded share of them once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.rows import WORD, column, packed, unpacked

_BUCKET_SHIFT = 52  # the upper 12 bits of a draw: 4,096 buckets a source


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size) with the ``target`` of each.

    ``weights`` repeat over the sources in code-point order, null last. In the
    order of size to weight the sources that stop at their cap come first, so
    all rounds of clamping and sharing again are prefix sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    everything = Window.partitionBy()
    full = Window.orderBy("full_at", "source")
    earlier = full.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("sharing"))
    )
    # The first source that isn't full sets the level for all sources after it.
    open_level = F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "source", "level"))
    return weighed.withColumn("open", F.min(open_level).over(everything)).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("weight") * F.col("open.level"), "cap")).alias("target"),
    )


def mix_sources(
    df: DataFrame,
    weights: Sequence[float],
    max_epochs: float = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Each row with ``size`` in words, ``source_size``, ``target`` and ``copies`` to take.

    A source whose target is 2.4 times its size takes every document twice and
    the documents of lowest seeded draw a third time, up to the words that bring
    it nearest to its target. That draw is found from a histogram and from the
    documents of one histogram bucket, so no task orders a whole source.

    A null source is a source of its own. Rows with equal keys share a draw and so
    are taken alike. A source without words takes no copies. An empty table stays
    empty. Input columns named like a result are replaced.
    """
    sized = packed(
        df,
        source=column(source),
        size=word_count(column(text)),
        draw=F.xxhash64(F.lit(seed), column(key)),
    ).withColumn("bucket", F.shiftright("draw", _BUCKET_SHIFT))
    histogram = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = (
        water_fill(sources, weights, max_epochs)
        .withColumn(
            "epochs",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0),
        )
        .withColumn("whole", F.floor("epochs"))
        .withColumn("part", (F.col("epochs") - F.col("whole")) * F.col("source_size"))
    )

    running = Window.partitionBy("source").orderBy("bucket")
    cut = (
        _join_source(histogram.withColumn("sum", F.sum("words").over(running)), plan, "part")
        .where("part > 0 AND sum >= part AND sum - words < part")
        .select("source", "bucket", "part", (F.col("sum") - F.col("words")).alias("before"))
    )
    near = sized.select("source", "bucket", "draw", "size").alias("d").join(
        cut.alias("c"),
        F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.bucket") == F.col("c.bucket")),
    ).select("d.source", "d.bucket", "draw", "size", "part", "before")
    ordered = Window.partitionBy("source").orderBy("draw")
    limits = (
        near.withColumn("middle", F.col("before") + F.sum("size").over(ordered) - F.col("size") / 2)
        .groupBy("source")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("middle") <= F.col("part"), F.col("draw"))),
                F.min("draw") - 1,
            ).alias("limit")
        )
    )
    decided = _join_source(plan, limits, "limit")
    # Told to every bucket, so that rows of a large source meet their plan in many tasks.
    told = _join_source(
        histogram.select("source", "bucket"), decided, "source_size", "target", "whole", "limit"
    )
    mixed = _join_source(sized, told, "source_size", "target", "whole", "limit", by_bucket=True)
    extra = F.when(F.col("draw") <= F.col("limit"), 1).otherwise(0)
    return unpacked(
        mixed.withColumn("copies", (F.col("whole") + extra).cast("long")),
        df.columns, "size", "source_size", "target", "copies",
    )


def _join_source(
    left: DataFrame, right: DataFrame, *take: str, by_bucket: bool = False
) -> DataFrame:
    """Columns ``take`` of ``right`` added to ``left`` by source, null matching null."""
    same = F.col("l.source").eqNullSafe(F.col("r.source"))
    if by_bucket:
        same &= F.col("l.bucket") == F.col("r.bucket")
    return left.alias("l").join(right.alias("r"), same, "left").select(
        "l.*", *(f"r.{name}" for name in take)
    )
