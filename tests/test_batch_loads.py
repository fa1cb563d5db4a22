"""Set-based batch loads against a plain batch-by-batch simulation."""

from __future__ import annotations

import pytest

import brute
from chronodim.operators import scd
from chronodim.plans import dimension
from chronodim.sources.tables import read_table
from helpers import assert_same, spark_rows

RULES = {
    "scd1_blank_load": "blank",
    "scd1_strict_load": "strict",
    "scd1_null_safe_load": "null_safe",
    "scd4_current_upsert": "always",
}


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return {
        t: _dicts(read_table(spark, small_dir, t))
        for t in ("dim_customer", "staged_customers", "dim_customer_prev")
    }


@pytest.mark.parametrize("name", sorted(RULES))
def test_type1_family(spark, small_dir, inputs, name):
    actual = spark_rows(getattr(dimension, name)(spark, small_dir))
    expected = brute.type1(inputs["dim_customer"], inputs["staged_customers"], RULES[name])
    assert_same(actual, expected)


@pytest.mark.parametrize("mode", ["any_change", "own_change"])
def test_type3_previous_email(spark, small_dir, inputs, mode):
    fn = dimension.scd3_previous_email_load if mode == "any_change" else dimension.scd3_own_change_load
    actual = spark_rows(fn(spark, small_dir))
    table = brute.type3(inputs["dim_customer_prev"], inputs["staged_customers"], "previous_email", "email", mode)
    expected = [(k, *v[:3], p, *v[3:], ts) for k, v, p, ts in table]
    assert_same(actual, expected)


def test_type3_previous_street(spark, small_dir, inputs):
    actual = spark_rows(dimension.scd3_previous_street_load(spark, small_dir))
    table = brute.type3(inputs["dim_customer"], inputs["staged_customers"], "previous_street", "street", "any_change")
    assert_same(actual, [(k, *v, p, ts) for k, v, p, ts in table])


@pytest.mark.parametrize("rule", ["blank", "null_safe", "always"])
def test_window_evaluation_equals_fold(spark, small_dir, rule):
    """The lag-window evaluation of equivalence rules equals the per-key fold."""
    dim = read_table(spark, small_dir, "dim_customer")
    staged = read_table(spark, small_dir, "staged_customers")
    from chronodim.operators import staging as st

    keyed, unkeyed = st.load_batches(staged)
    folded = scd.fold_load(dim, keyed, scd.CUSTOMER, rule).unionByName(
        unkeyed.select("customer_id", *scd.CUSTOMER.attributes, unkeyed["batch_time"].alias("update_timestamp"))
    )
    assert_same(spark_rows(scd.type1_load(dim, staged, scd.CUSTOMER, rule)), spark_rows(folded))


def test_batch_counts(spark, small_dir, inputs):
    """Per-batch counts equal those of a batch-by-batch run."""
    dim, staged = inputs["dim_customer"], inputs["staged_customers"]
    expected = []
    table = [[r["customer_id"], tuple(r[a] for a in brute.ATTRS), r["update_timestamp"]] for r in dim]
    files = {}
    for r in staged:
        files.setdefault(r["file_time"], set()).add(r["source_file"])
    for t, rows in brute.batches(staged):
        updated = inserted = 0
        index = {}
        for row in table:
            if row[0] is not None:
                index.setdefault(row[0], []).append(row)
        for k, values in rows:
            targets = index.get(k) if k is not None else None
            if not targets:
                table.append([k, values, t])
                inserted += 1
                continue
            for row in targets:
                if brute.changed(row[1], values, "blank"):
                    row[1], row[2] = values, t
                    updated += 1
        expected.append((t, len(files[t]), updated, inserted))
    assert_same(spark_rows(dimension.scd1_batch_counts(spark, small_dir)), expected)


def test_type2_and_type4_chains(spark, small_dir, inputs):
    from chronodim.plans import versioning
    from chronodim.spec import OPEN_END

    for kind, start, job in (
        ("type2", versioning.scd2_history_merge, versioning.type2_end_to_end),
        ("type4", versioning.scd4_history_merge, versioning.type4_end_to_end),
    ):
        expected = brute.versioned(
            inputs["dim_customer"], inputs["staged_customers"], start(spark, small_dir).collect(), kind, OPEN_END
        )
        assert_same(spark_rows(job(spark, small_dir)), expected)


def test_plain_merge_load(spark, small_dir, inputs):
    actual = spark_rows(dimension.scd1_plain_merge_load(spark, small_dir))
    expected = brute.type1(inputs["dim_customer"], inputs["staged_customers"], "blank", insert_every_new_row=True)
    assert_same(actual, expected)


def test_snapshot_feed_round_trip(spark, small_dir, inputs):
    """Applying the derived feed to the stored dimension gives the loaded dimension."""
    from collections import Counter

    from chronodim.plans import versioning

    state = Counter(tuple(r[c] for c in ("customer_id", *brute.ATTRS, "update_timestamp")) for r in inputs["dim_customer"] if r["customer_id"] is not None)
    for r in versioning.snapshot_change_feed(spark, small_dir).collect():
        row = tuple(r)[:9]
        state[row] += 1 if r.change_action == "INSERT" else -1
    after = Counter(r for r in brute.type1(inputs["dim_customer"], inputs["staged_customers"], "blank") if r[0] is not None)
    assert +state == after


def test_attribution_after_refresh(spark, small_dir):
    """Revenue by city against the refreshed history, by brute force over all valid versions."""
    import decimal
    from collections import defaultdict

    from chronodim.plans import versioning

    history = versioning.type2_end_to_end(spark, small_dir).collect()
    by_key = defaultdict(list)
    for v in history:
        if v.customer_id is not None and v.start_time is not None and v.end_time is not None:
            by_key[v.customer_id].append(v)
    facts = {r.purchase_id: r for r in read_table(spark, small_dir, "purchase_facts").collect()}
    sums = defaultdict(lambda: [0, decimal.Decimal("0")])

    def pref(v):
        return (-v.start_time.timestamp(), *[(getattr(v, a) is not None, getattr(v, a) or "") for a in brute.ATTRS])

    for f in facts.values():
        valid = [v for v in by_key.get(f.customer_id, []) if v.start_time <= f.purchased_at < v.end_time]
        key = (min(valid, key=pref).city, True) if valid else (None, False)
        sums[key][0] += 1
        sums[key][1] += f.amount
    expected = [(c, a, n, total) for (c, a), (n, total) in sums.items()]
    assert_same(spark_rows(versioning.attribution_after_refresh(spark, small_dir)), expected)
