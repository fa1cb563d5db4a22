"""Landing parsing and staging profiles against plain-Python statements of the rules."""

from __future__ import annotations

import re
from collections import defaultdict

from chronodim.plans import staging
from chronodim.sources.tables import read_table
from helpers import assert_same, spark_rows

PATTERN = re.compile(r".*customer_.*\.csv")


def split_line(text):
    """Split on commas outside double quotes; quoted fields lose their quotes."""
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f for f in fields]


def key_ok(text):
    if text == "":
        return True
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return False
    return -(2**63) <= int(text) < 2**63


def first_versions(lines):
    files = defaultdict(list)
    for r in lines:
        if PATTERN.fullmatch(r["file_path"]):
            files[(r["file_path"], r["file_time"])].append(r)
    first = {}
    for path, t in files:
        if path not in first or t < first[path]:
            first[path] = t
    return {(p, t): sorted(files[(p, t)], key=lambda r: r["line_no"]) for p, t in first.items()}


def parse(lines):
    rows, rejected = [], []
    for (path, t), body in first_versions(lines).items():
        data, bad = [], []
        for r in body:
            if r["line_no"] == 1:
                continue
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if text == "":
                continue
            fields = split_line(text)
            ok = len(fields) == 8 and key_ok(fields[0])
            data.append((r["line_no"], fields))
            if not ok:
                bad.append(r["line_no"])
        if bad:
            rejected.append((path, t, len(bad), min(bad), len(data)))
            continue
        for line_no, f in data:
            vals = [v if v != "" else None for v in f]
            key = int(vals[0]) if vals[0] is not None else None
            rows.append((key, *vals[1:], path, line_no, t))
    return rows, rejected


WHITE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_quality_profile(spark, small_dir):
    staged = {(r.source_file, r.file_time, r.line_no): r for r in read_table(spark, small_dir, "staged_customers").collect()}
    attrs = ["first_name", "last_name", "email", "street", "city", "state", "country"]
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (f, t, _), r in staged.items():
        for a in attrs:
            v = r[a]
            c = acc[(f, t, a)]
            if v is None:
                c[0] += 1
                continue
            c[1] += v == ""
            c[2] += v != "" and (v[0] in WHITE or v[-1] in WHITE)
            c[3] += v.upper() == v and v.lower() != v
            c[4] += len(v) > 200
    expected = [(*k, *v) for k, v in acc.items()]
    assert_same(spark_rows(staging.staging_quality_profile(spark, small_dir)), expected)


def test_approximations_within_bounds(spark, mid_dir):
    staged = read_table(spark, mid_dir, "staged_customers").distinct()
    days = defaultdict(set)
    for r in staged.select("file_time", "customer_id").collect():
        if r.customer_id is not None:
            days[r.file_time.date()].add(r.customer_id)
    for r in staging.approx_distinct_customers_daily(spark, mid_dir).collect():
        truth = len(days.get(r.file_date, ()))
        assert abs(r.approx_customers - truth) <= 0.05 * truth
    counts = defaultdict(int)
    for r in staged.select("customer_id").collect():
        if r.customer_id is not None:
            counts[r.customer_id] += 1
    c100 = sorted(counts.values(), reverse=True)[99]
    top = {r.customer_id: r.estimated_rows for r in staging.approx_top_staged_keys(spark, mid_dir).collect()}
    assert len(top) <= 100
    assert all(k in top for k, c in counts.items() if c >= 1.02 * c100)
    assert all(counts[k] >= 0.98 * c100 and abs(v - counts[k]) <= 0.02 * counts[k] for k, v in top.items())


def test_duration_quantiles_rank_error(spark, mid_dir):
    from chronodim.plans import history
    from chronodim.spec import OPEN_END

    rows = read_table(spark, mid_dir, "customer_versions").collect()
    durations = sorted(
        (r.end_time - r.start_time).total_seconds()
        for r in rows
        if r.start_time and r.end_time and r.end_time != OPEN_END and r.end_time > r.start_time
    )
    out = history.approx_version_duration_quantiles(spark, mid_dir).collect()[0]
    n = len(durations)
    assert out.closed_versions == n
    for q, value in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
        lo = sum(1 for d in durations if d < value)
        hi = sum(1 for d in durations if d <= value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
