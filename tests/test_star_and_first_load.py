"""Jobs whose keys or times differ from run to run, against their rules stated plainly."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from chronodim.operators.changes import undo_changes
from chronodim.plans import dimension, facts
from chronodim.sources.tables import read_table
from chronodim.spec import CUSTOMER
from helpers import assert_same, duck_rows, spark_rows

VERSION = "v.start_time, v.first_name, v.last_name, v.email, v.street, v.city, v.state, v.country"
SALES = f"""
WITH p AS (SELECT DISTINCT purchase_id, customer_id, purchased_at, amount FROM purchase_facts),
m AS (SELECT p.purchase_id, {VERSION} FROM p JOIN customer_versions v ON v.customer_id = p.customer_id
      AND v.start_time <= p.purchased_at AND p.purchased_at < v.end_time
      QUALIFY row_number() OVER (PARTITION BY p.purchase_id ORDER BY v.start_time DESC,
          {", ".join(f"v.{a} NULLS FIRST" for a in CUSTOMER.attributes)}) = 1)
SELECT p.*, m.* EXCLUDE purchase_id FROM p LEFT JOIN m USING (purchase_id)"""


@pytest.fixture(params=["sf0.001", "odd"])
def base_dir(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_sales_star_has_one_key_per_version(spark, base_dir):
    rows = facts.sales_star_load(spark, base_dir).collect()
    assert_same([r[:4] + r[5:] for r in rows], duck_rows(base_dir, SALES))
    described = defaultdict(set)
    for r in rows:
        described[r.version_key].add((r.customer_id if r.version_start else None, *r[5:]))
    assert all(len(found) == 1 for found in described.values())
    assert len(set.union(*described.values())) == len(described)


def test_first_load_takes_the_last_line_per_key_and_one_run_time(spark, base_dir):
    start = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    rows = dimension.dimension_first_load(spark, base_dir).collect()
    end = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    latest, unkeyed = {}, {}
    for s in read_table(spark, base_dir, "staged_customers").collect():
        line = (s.file_time, s.source_file, s.line_no)
        values = (s.customer_id, *(s[a] for a in CUSTOMER.attributes))
        if s.customer_id is None:
            unkeyed[line] = values
        else:
            latest[s.customer_id] = max(latest.get(s.customer_id, (line, values)), (line, values), key=lambda e: e[0])
    assert_same([r[:-1] for r in rows], [v for _, v in latest.values()] + list(unkeyed.values()))
    times = {r.update_timestamp for r in rows}
    assert len(times) == 1 and start <= times.pop() <= end


def test_undoing_commits_one_by_one(spark):
    """Made-up rows: inserted and deleted again, corrected in place, repeated, without a key."""
    day = [dt.datetime(2024, 1, n) for n in range(1, 10)]

    def row(key, name, time):
        return (key, name, *["x"] * 6, time)

    dim = [row(1, "corrected", day[2]), row(2, "old", day[0]), row(None, "n", day[1]), row(4, "kept", None), row(4, "kept", None)]
    feed = [
        (*row(1, "new", day[2]), "INSERT", True, day[2]), (*row(1, "first", day[1]), "DELETE", True, day[2]),
        (*row(1, "first", day[1]), "INSERT", False, day[1]), (*row(3, "gone", day[0]), "DELETE", False, day[3]),
        (*row(3, "gone", day[0]), "DELETE", False, day[3]), (*row(None, "n", day[1]), "INSERT", False, day[4]),
        (*row(5, "same", day[5]), "INSERT", True, day[5]), (*row(5, "before", day[5]), "DELETE", True, day[5]),
    ]
    restored = list(dim)
    for commit in sorted({f[-1] for f in feed}, reverse=True):
        rows = {f for f in feed if f[-1] == commit}
        taken = {(f[0], f[8]) for f in rows if f[9] == "INSERT"}
        restored = [r for r in restored if (r[0], r[8]) not in taken] + [f[:9] for f in rows if f[9] == "DELETE"]
    columns = "customer_id long, " + ", ".join(f"{a} string" for a in CUSTOMER.attributes) + ", update_timestamp timestamp_ntz"
    stored = spark.createDataFrame(dim, columns)
    changes = spark.createDataFrame(feed, columns + ", change_action string, change_is_update boolean, commit_time timestamp_ntz")
    assert_same(spark_rows(undo_changes(stored, changes)), restored)
