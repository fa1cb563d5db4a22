"""Histories with two times: when a state was valid, and when that was known.

A resent or late report changes what is held about the past. A history that keeps both
times still answers as it did before, so a published figure can be computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronodim.functions.timeutil import open_end, to_micros, ts_literal
from chronodim.operators.staging import latest_per_key
from chronodim.operators.temporal import from_micros
from chronodim.spec import CUSTOMER, OPEN_END, DimensionSpec

_OPEN_MICROS = (OPEN_END - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _next_starts(batches):
    """For every start, which later start ended it from which moment on.

    Rows come by key, latest start first. The stack holds the later starts that can still
    be the next one: each was known earlier than all nearer ones. A start leaves it for
    good once a nearer one was known as early, so the work grows with the rows alone.
    """
    import pandas as pd

    key, later = None, []
    for rows in batches:
        found = []
        for k, start, known in zip(rows["k"].tolist(), rows["start"].tolist(), rows["known"].tolist()):
            if k != key:
                key, later = k, []
            while later and later[-1][1] > known:
                end, since = later.pop()
                found.append((k, start, since, end))
            found.append((k, start, known, later[-1][0] if later else _OPEN_MICROS))
            if later and later[-1][1] == known:
                later.pop()
            later.append((start, known))
        yield pd.DataFrame(found, columns=["k", "start", "since", "end"])


def known_history(
    reports: DataFrame, valid_from: str, reported: str, order: list[str], spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """Every version that was ever held, with the time it was valid and the time it was held.

    ``reports`` say what a key's attributes were from ``valid_from`` on, and arrived at
    ``reported``. Of reports on one key and start the last to arrive counts, of those that
    arrived together the one with the greatest ``order``. A version lasts to the key's next
    start held at that moment. Reports without key, start or arrival are left out; one that
    changes nothing makes no row.

    Returns the key, the attributes, ``valid_from``, ``valid_to``, ``known_from`` and
    ``known_to``; what still holds is open-ended.

    Attributes and ends change apart from each other. The ends need only times, so only
    these pass through Python, one row for each key and start.
    """
    key = spec.key
    rows = reports.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull() & F.col(reported).isNotNull())
    values = latest_per_key(rows, [valid_from, reported], spec, order).select(
        F.col(key).alias("k"),
        F.col(valid_from).alias("valid_from"),
        F.col(reported).alias("known_from"),
        F.struct(*spec.attributes).alias("_values"),
    )
    starts = (
        rows.groupBy(F.col(key).alias("k"), to_micros(F.col(valid_from)).alias("start"))
        .agg(F.min(to_micros(F.col(reported))).alias("known"))
        .repartition("k")
        .sortWithinPartitions("k", F.desc("start"))
    )
    times = [T.StructField(c, T.LongType()) for c in ("start", "since", "end")]
    ends = starts.mapInPandas(_next_starts, T.StructType([starts.schema["k"], *times])).select(
        "k",
        from_micros(F.col("start")).alias("valid_from"),
        from_micros(F.col("since")).alias("known_from"),
        from_micros(F.col("end")).alias("_end"),
    )

    in_time = Window.partitionBy("k", "valid_from").orderBy("known_from")
    # The range takes in all that became known at the same moment.
    so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.struct(*(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("_values", "_end")))
    return (
        values.unionByName(ends, allowMissingColumns=True)
        .withColumn("_held", held)
        .withColumn("_before", F.lag("_held").over(in_time))
        .where(~F.col("_held").eqNullSafe(F.col("_before")))
        .select(
            F.col("k").alias(key),
            *(F.col(f"_held._values.{a}") for a in spec.attributes),
            "valid_from",
            F.col("_held._end").alias("valid_to"),
            "known_from",
            F.coalesce(F.lead("known_from").over(in_time), open_end()).alias("known_to"),
        )
    )


def known_at(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """The versions that a :func:`known_history` held at the moment ``at``."""
    t = ts_literal(at) if isinstance(at, dt.datetime) else at
    return history.where((F.col("known_from") <= t) & (t < F.col("known_to"))).drop("known_from", "known_to")
