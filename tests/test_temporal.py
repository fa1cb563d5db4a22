"""Point-in-time lookups with overlapping versions and hot keys (hand-made versions are made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from chronodim.operators.temporal import as_of_join, repaired_versions
from chronodim.plans import facts as plans
from chronodim.sources.tables import history_schema, read_table
from chronodim.spec import CUSTOMER, OPEN_END
from helpers import assert_same, spark_rows


def d(day):
    return dt.datetime(2020, 1, day)


def brute_version(versions, key, t):
    valid = [v for v in versions if v[0] == key and v[8] is not None and v[9] is not None and v[8] <= t < v[9]]
    if not valid:
        return None
    nulls_first = lambda s: (s is not None, s or "")  # sort key for one attribute
    valid.sort(key=lambda v: (-v[8].timestamp(), *[nulls_first(a) for a in v[1:8]]))
    return valid[0]


def row(key, city, start, end, current=True):
    return (key, "F", "L", "e", "s", city, "st", "co", start, end, current)


@pytest.fixture
def versions(spark):
    rows = [
        row(1, "Old", d(1), OPEN_END, False),  # outlives the newer versions
        row(1, "Mid", d(3), d(5)),
        row(1, "New", d(7), d(9)),
        row(1, "Tie-b", d(10), d(20)),
        row(1, "Tie-a", d(10), d(12)),
        row(2, "Only", d(2), d(4)),
        row(2, None, d(4), d(4)),  # empty interval, never valid
        row(None, "NoKey", d(1), OPEN_END),
    ]
    return rows, spark.createDataFrame(rows, history_schema(CUSTOMER))


@pytest.mark.parametrize("hot", [10**9, 1])
def test_as_of_join_matches_brute_force(spark, versions, hot):
    rows, df = versions
    times = [d(i) for i in range(1, 25)] + [dt.datetime(2020, 1, 4, 12)]
    facts = [(i, k, t) for i, (k, t) in enumerate((k, t) for k in (1, 2, 3, None) for t in times)]
    fdf = spark.createDataFrame(facts, "fact_id long, customer_id long, at timestamp_ntz")
    out = as_of_join(fdf, df, "customer_id", "at", hot_key_rows=hot)
    got = {r.fact_id: (r.version.city if r.version else "-") for r in out.collect()}
    expected = {}
    for i, k, t in facts:
        v = brute_version(rows, k, t) if k is not None else None
        expected[i] = v[5] if v else "-"
    assert got == expected


def test_segments_are_disjoint(spark, versions):
    _, df = versions
    segs = sorted((r.customer_id, r.start_time, r.end_time) for r in repaired_versions(df).collect())
    for (k1, s1, e1), (k2, s2, e2) in zip(segs, segs[1:]):
        assert s1 < e1
        if k1 == k2:
            assert e1 <= s2


def test_point_in_time_hot_key_path(spark, small_dir):
    """Salting hot keys by month does not change attribution on the project tables."""
    from chronodim.operators import facts as fx

    f = read_table(spark, small_dir, "purchase_facts")
    h = read_table(spark, small_dir, "customer_versions")
    plain = fx.revenue_by_version_attribute(fx.attribute_facts(f, h), "city")
    salted = fx.revenue_by_version_attribute(fx.attribute_facts(f, h, hot_key_rows=2), "city")
    assert_same(spark_rows(plain), spark_rows(salted))


def test_sliced_lag_equals_plain_lag(spark, small_dir):
    """Cutting hot keys into time slices does not change consecutive-version pairs."""
    from chronodim.operators import history as hx

    h = read_table(spark, small_dir, "customer_versions")
    plain = hx.consecutive_pairs(h, hot_key_rows=10**9)
    sliced = hx.consecutive_pairs(h, hot_key_rows=2)
    assert_same(spark_rows(plain), spark_rows(sliced))


def test_sliced_compaction_equals_plain(spark, small_dir):
    from chronodim.operators import history as hx

    h = read_table(spark, small_dir, "customer_versions")
    assert_same(spark_rows(hx.compact(h, hot_key_rows=10**9)), spark_rows(hx.compact(h, hot_key_rows=2)))


def test_sliced_overlap_counts_equal_plain(spark, small_dir):
    from chronodim.operators import history as hx

    h = hx.keyed_distinct(read_table(spark, small_dir, "customer_versions"))
    assert_same(spark_rows(hx.overlap_counts(h, hot_key_rows=10**9)), spark_rows(hx.overlap_counts(h, hot_key_rows=2)))


@pytest.mark.parametrize("hot", [10**9, 5])
def test_versions_inside_versions_match_brute_force(spark, hot):
    """Made-up versions that lie inside each other several deep, also across time slices."""
    pick = random.Random(7)
    start = dt.datetime(2020, 1, 1)
    rows = []
    for key in range(12):
        for n in range(pick.randint(1, 40)):
            begin = start + dt.timedelta(hours=pick.randint(0, 300))
            end = OPEN_END if pick.random() < 0.1 else begin + dt.timedelta(hours=pick.choice([0, 1, 5, 50, 200]))
            rows.append(row(key, pick.choice([None, "A", "B", f"C{n}"]), begin, end))
    facts = [(n, n % 13, start + dt.timedelta(minutes=30 * pick.randint(0, 900))) for n in range(1500)]
    df = spark.createDataFrame(rows, history_schema(CUSTOMER))
    fdf = spark.createDataFrame(facts, "fact_id long, customer_id long, at timestamp_ntz")
    for versions in (df, repaired_versions(df)):
        out = as_of_join(fdf, versions, "customer_id", "at", hot_key_rows=hot).collect()
        assert len(out) == len(facts)
        for r in out:
            expected = brute_version(rows, r.customer_id, r.at)
            assert (r.version and r.version.city) == (expected and expected[5])
            assert (r.version is None) == (expected is None)


def test_attribution_reads_each_table_twice_and_runs_no_python(spark, small_dir):
    """Once for the sizes of keys, once for the sweep."""
    plan = plans.point_in_time_revenue(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 4
    assert "Python" not in plan and "InPandas" not in plan
