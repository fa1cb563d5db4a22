"""What was known when: late and resent reports against a history built anew at every moment."""

from __future__ import annotations

import datetime as dt
import random

from chronodim.operators.known import known_at, known_history
from chronodim.spec import OPEN_END, DimensionSpec
from helpers import assert_same, spark_rows

ITEM = DimensionSpec(key="item", attributes=("price",))
SCHEMA = "item string, price string, day timestamp_ntz, arrived timestamp_ntz, line int"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def versions_at(rows, moment):
    """(item, price, start, end) held at ``moment``, straight from the rules."""
    held = {}
    for item, price, start, arrived, line in rows:
        if None not in (item, start, arrived) and arrived <= moment:
            held[item, start] = max(held.get((item, start), ()), (arrived, line, price), key=lambda r: r[:2])
    for (item, start), (_, _, price) in held.items():
        later = [s for i, s in held if i == item and s > start]
        yield item, price, start, min(later, default=OPEN_END)


def test_every_moment_has_the_history_held_then(spark):
    """Made-up price reports in order, backwards, resent and several at once."""
    draw = random.Random(5)
    rows = [("forwards", f"{n % 3}", day(n), day(n), 1) for n in range(12)]
    rows += [("backwards", None if n % 4 else "1", day(n), day(30 - n), 1) for n in range(12)]
    rows += [("together", f"{n}", day(n % 4), day(9), n) for n in range(12)]
    for n in range(300):
        rows.append((f"mixed{n % 5}", draw.choice("12") if n % 9 else None, day(draw.randrange(15)), day(draw.randrange(30)), n))
    rows += [(None, "1", day(1), day(1), 1), ("forwards", "9", None, day(1), 1), ("forwards", "9", day(1), None, 1)]
    history = known_history(spark.createDataFrame(rows + rows[:40], SCHEMA), "day", "arrived", ["line"], ITEM).cache()
    for n in range(-1, 32):
        assert_same(spark_rows(known_at(history, day(n))), versions_at(rows, day(n)))

    found = sorted(spark_rows(history), key=lambda r: (r[0], r[2], r[4]))
    for one, other in zip(found, found[1:]):
        if one[0] == other[0] and one[2] == other[2]:
            assert one[5] == other[4] and one[1:4] != other[1:4]
    assert all(r[4] < r[5] for r in found)


def test_no_reports_no_history(spark):
    assert known_history(spark.createDataFrame([], SCHEMA), "day", "arrived", ["line"], ITEM).collect() == []
