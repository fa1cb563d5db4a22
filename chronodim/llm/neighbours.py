"""Each row beside the next one in descending key order, without sorting in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.rows import column, packed


def _first_not_below(heads: list, key: Column) -> Column:
    """Index of the first of the sorted ``heads`` that is not below ``key``."""
    array, size = F.array(*map(F.lit, heads)), len(heads)
    steps = [1 << n for n in range(size.bit_length(), -1, -1)]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda low, step: F.when(
            (low + step <= size) & (F.get(array, low + step - 1) < key), low + step
        ).otherwise(low),
    )


def with_next(df: DataFrame, key: str, take: list[str], rows_per_range: int = 5_000) -> DataFrame:
    """``df`` with struct ``next``: columns ``take`` of the row with the next smaller key.

    The row after the smallest key is the one with the greatest. Keys are cut into
    ranges that end at sampled keys. The row at the end of a range is copied into
    the range above it, so every range finds its neighbours alone. About one key in
    ``rows_per_range``, and one in 2,000 ranges at least, reaches the driver.

    Rows with equal keys follow each other in no fixed order. Rows with a null key
    have a null ``next``. An empty table stays empty.
    """
    total = df.count()
    apart = max(rows_per_range, math.ceil(total / 2_000))
    keys = df.select(column(key).alias("key")).where("key IS NOT NULL")
    sample = keys.where(F.pmod(F.xxhash64("key"), F.lit(apart)) == 0).distinct()
    heads = sorted({r.key for r in sample.union(keys.agg(F.max("key"))).collect()} - {None})
    if not heads:
        return df.withColumn("next", F.lit(None).cast(df.select(F.struct(*take)).schema[0].dataType))
    # Rows without a key have no neighbours; they spread over ranges of their own.
    own = F.when(F.col("key").isNull(), -1 - F.pmod(F.xxhash64("row"), F.lit(1_000))).otherwise(
        _first_not_below(heads, F.col("key"))
    )
    ranged = packed(df, key=column(key)).withColumn("range", own.cast("int"))
    above = F.when(
        F.array_contains(F.array(*map(F.lit, heads)), F.col("key")),
        F.array("range", ((F.col("range") + 1) % len(heads)).cast("int")),
    ).otherwise(F.array("range"))
    # A copy stands after every row of its range, as the smallest key would.
    dealt = ranged.select("row", "key", "range", F.posexplode(above).alias("copy", "at"))
    order = Window.partitionBy("at").orderBy("copy", F.col("key").desc())
    following = F.lead(F.struct(*(F.col("row")[c].alias(c) for c in take))).over(order)
    return (
        dealt.withColumn("next", following)
        .where("copy = 0")
        .select("row.*", F.when(F.col("key").isNotNull(), F.col("next")).alias("next"))
    )
