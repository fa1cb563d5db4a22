"""Exact duplicates: a Bloom filter of repeated hashes lets unique rows pass unshuffled.

The first pass counts, with map-side combining, how often each filter slot is
hit and keeps the slots hit more than once. The second pass tests every row: if
one of its slots was hit once only, its text is certain to be unique. The other
rows, the true copies and a few false alarms, are grouped by their digest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.rows import column, packed, unpacked

# Runs of white space other than one plain space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_BLOCK_BITS = 32_768


def even_spaces(text: Column) -> Column:
    """``text`` with every run of white space turned into one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def _slots(digest: Column) -> tuple[Column, Column]:
    """Two slots inside a row's filter block, from the upper bits of its hash."""
    return (
        F.shiftrightunsigned(digest, 34).bitwiseAND(F.lit(_BLOCK_BITS - 1)),
        F.shiftrightunsigned(digest, 49).bitwiseAND(F.lit(_BLOCK_BITS - 1)),
    )


def _is_set(bits: Column, slot: Column) -> Column:
    byte = F.substr(bits, (F.floor(slot / 8) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, (slot % 8).cast("int")) == 1


def mark_copies(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bits_per_row: int = 16,
    max_filter_mb: int = 64,
) -> DataFrame:
    """Each row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after turning runs of white space into one
    space; null counts as empty. The smallest ``key`` of equal texts is kept.

    The filter takes ``bits_per_row`` bits a row and at most ``max_filter_mb``,
    which bounds the broadcast. On a table too large for it more unique rows are
    shuffled; results are the same.

    Rows that repeat both key and text are one document and are all marked kept.
    A null key is kept only if its whole group has null keys. An empty table
    stays empty. Input columns named like a result are replaced.
    """
    blocks = min(max_filter_mb * 256, max(1, math.ceil(df.count() * bits_per_row / _BLOCK_BITS)))
    even = even_spaces(column(text))
    hashed = packed(df, id=column(key), even=even, hash=F.xxhash64(even)).withColumn(
        "block", F.pmod("hash", F.lit(blocks))
    )
    first, second = _slots(F.col("hash"))
    repeated = (
        hashed.select("block", F.explode(F.array(first, second)).alias("slot"))
        .groupBy("block", "slot")
        .agg(F.count("*").alias("hits"))
        .where("hits > 1")
        .groupBy("block")
        .agg(F.bitmap_construct_agg("slot").alias("bits"))
    )
    tested = hashed.join(F.broadcast(repeated), "block", "left").withColumn(
        "suspect",
        F.coalesce(_is_set(F.col("bits"), first) & _is_set(F.col("bits"), second), F.lit(False)),
    )
    digest = F.sha2("even", 256).alias("text_sha256")
    unique = tested.where(~F.col("suspect")).select(
        "row", "id", digest, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    suspects = tested.where("suspect").select("row", "id", digest)
    groups = suspects.groupBy("text_sha256").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = suspects.join(groups, "text_sha256").select(unique.columns)
    marked = unique.union(grouped).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))
    return unpacked(marked, df.columns, "keep_id", "group_size", "kept", "text_sha256")
