"""Carrying whole input rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, **derived: Column) -> DataFrame:
    """The whole row of ``df`` as struct ``row`` beside ``derived`` columns.

    Inside an operator no input column can then clash with a working column.
    """
    whole = F.struct(*(column(c) for c in df.columns)).alias("row")
    return df.select(whole, *(value.alias(name) for name, value in derived.items()))


def unpacked(df: DataFrame, columns: list[str], *results: str) -> DataFrame:
    """The input ``columns`` again, followed by ``results``.

    An input column with the name of a result, in any case, gives way to it.
    """
    taken = {name.lower() for name in results}
    kept = [c for c in columns if c.lower() not in taken]
    return df.select(*(F.col("row").getField(c).alias(c) for c in kept), *results)
