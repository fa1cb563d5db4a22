"""Time helpers: literals, whole-second differences and month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronodim.spec import OPEN_END


def ts_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (no zone conversion)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def open_end() -> Column:
    return ts_literal(OPEN_END)


def to_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, without zone shifts."""
    return F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), col)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``, both truncated to the second."""
    return F.timestamp_diff(
        "SECOND", F.date_trunc("second", start), F.date_trunc("second", end)
    )


def floor_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` rounded toward zero (exact interval)."""
    return F.timestamp_diff("SECOND", start, end)


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Seconds with microseconds from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def month_label(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")
