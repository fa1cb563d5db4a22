"""Change-detection predicates over attribute columns.

Three rules decide whether an incoming row changes a stored row:

* ``strict``: some attribute has both values non-NULL and different; a change
  to or from NULL alone is missed (plain ``<>``).
* ``blank``: some attribute differs after NULL is read as ``''``.
* ``null_safe``: some attribute differs, NULL being equal only to NULL.

``always`` treats every match as a change (the Type 4 current table).
Comparisons are exact: case, spaces and Unicode forms matter.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES = ("strict", "blank", "null_safe", "always")


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def differs(old: Column, new: Column, rule: str) -> Column:
    """Never-NULL boolean: does one attribute pair count as changed."""
    if rule == "strict":
        return F.coalesce(old != new, F.lit(False))
    if rule == "blank":
        return F.coalesce(old, F.lit("")) != F.coalesce(new, F.lit(""))
    if rule == "null_safe":
        return ~old.eqNullSafe(new)
    if rule == "always":
        return F.lit(True)
    raise ValueError(f"unknown change rule {rule!r}; use one of {RULES}")


def changed(old: Callable[[str], Column], new: Callable[[str], Column], attributes, rule: str) -> Column:
    """OR of :func:`differs` over ``attributes``; ``old``/``new`` map a name to a column."""
    if rule == "always":
        return F.lit(True)
    return _any([differs(old(a), new(a), rule) for a in attributes])
