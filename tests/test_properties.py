"""Properties over generated small tables (made-up rows)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronodim.operators import changes as ch
from chronodim.operators import scd
from chronodim.sources.tables import dimension_schema
from chronodim.spec import CUSTOMER

VALUES = st.sampled_from([None, "", "a", "b", "A "])
TIMES = st.sampled_from([dt.datetime(2020, 1, d) for d in (1, 2, 3)])
ROW = st.tuples(st.sampled_from([None, 1, 2, 3]), *[VALUES] * 7, TIMES)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(before=st.lists(ROW, max_size=6), after=st.lists(ROW, max_size=6))
def test_feed_turns_before_into_after(spark, before, after):
    schema = dimension_schema(CUSTOMER)
    feed = ch.capture_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    state = Counter(r for r in before if r[0] is not None)
    for r in feed:
        row = tuple(r)[:9]
        if r.change_action == "DELETE":
            state[row] -= 1
        else:
            state[row] += 1
    assert +state == Counter(r for r in after if r[0] is not None)
    keys_before = {r[0] for r in before if r[0] is not None}
    keys_after = {r[0] for r in after if r[0] is not None}
    for r in feed:
        assert r.change_is_update == (r.customer_id in keys_before and r.customer_id in keys_after)


STAGED = (
    "customer_id long, first_name string, last_name string, email string, street string, city string, "
    "state string, country string, source_file string, line_no int, file_time timestamp_ntz"
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=8))
def test_type1_batch_applied_twice_changes_nothing(spark, rows):
    schema = dimension_schema(CUSTOMER)
    empty = spark.createDataFrame([], schema)
    staged = spark.createDataFrame(
        [(*r[:8], "f.csv", i, dt.datetime(2021, 1, 1)) for i, r in enumerate(rows)], STAGED
    )
    for rule in ("blank", "strict", "null_safe"):
        once = scd.type1_load(empty, staged, CUSTOMER, rule)
        once_rows = sorted(map(tuple, once.collect()), key=repr)
        # The same staged lines arriving again later change nothing.
        again = staged.withColumn("file_time", F.col("file_time") + F.expr("INTERVAL 1 DAY"))
        keyed_once = spark.createDataFrame([r for r in once_rows if r[0] is not None], schema)
        twice = scd.type1_load(keyed_once, again.where("customer_id IS NOT NULL"), CUSTOMER, rule).collect()
        assert sorted(map(tuple, twice), key=repr) == [r for r in once_rows if r[0] is not None]
