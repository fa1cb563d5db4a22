"""Row changes on immutable tables: conditional update, delete and merge.

Parquet tables cannot be changed in place, so each operator returns the new
table as a DataFrame; writing it out replaces the old version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.functions.compare import changed


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``condition`` is true; other rows and columns are kept.

    A NULL condition leaves the row alone. Columns not assigned (for instance
    the change timestamp) keep their values.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.select(
        *[
            (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, NULL keys forming one group."""
    return df.groupBy(key).agg(F.count("*").alias("row_count"))


def merge_by_key(
    target: DataFrame,
    source: DataFrame,
    key: str,
    attributes: list[str],
    rule: str,
    stamp: Column,
    stamp_column: str,
) -> DataFrame:
    """One MERGE of a source with at most one row per key into ``target``.

    Matched rows that ``rule`` calls changed take the source attributes and
    ``stamp``; unmatched source rows are inserted with ``stamp``; target rows
    without a match stay. NULL keys never match.
    """
    s = source.select(F.col(key).alias("_sk"), *[F.col(a).alias(f"_s_{a}") for a in attributes]).withColumn(
        "_in_s", F.lit(True)
    )
    t = target.withColumn("_in_t", F.lit(True))
    j = t.join(s, t[key] == s["_sk"], "full_outer")
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    hit = matched & changed(lambda a: F.col(a), lambda a: F.col(f"_s_{a}"), attributes, rule)
    insert = F.col("_in_t").isNull()
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.when(insert, F.col("_sk")).otherwise(F.col(key)).alias(key))
        elif c in attributes:
            cols.append(F.when(hit | insert, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp_column:
            cols.append(F.when(hit | insert, stamp).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(insert, F.lit(None)).otherwise(F.col(c)).alias(c))
    return j.select(*cols)
