"""Small hand-made inputs with NULLs, repeated keys and odd values (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chronodim.functions.compare import changed
from chronodim.operators import changes as ch
from chronodim.operators import merge as mg
from chronodim.operators import scd
from chronodim.operators import versioning as vs
from chronodim.sources.tables import dimension_schema, history_schema
from chronodim.spec import CUSTOMER, OPEN_END
from helpers import assert_same, spark_rows

T0 = dt.datetime(1995, 1, 1)
T1 = dt.datetime(1998, 1, 1)
T2 = dt.datetime(2000, 1, 1)
T3 = dt.datetime(2001, 1, 1)
STAGED = (
    "customer_id long, first_name string, last_name string, email string, street string, city string, "
    "state string, country string, source_file string, line_no int, file_time timestamp_ntz"
)


def person(email, city="New York", street="123 Main St"):
    return ("John", "Doe", email, street, city, "NY", "USA")


def test_change_rules(spark):
    """Stored and incoming email under each rule (other attributes equal)."""
    cases = [
        ("a", "a", False, False, False),
        ("a", "b", True, True, True),
        ("a", None, False, True, True),
        (None, "a", False, True, True),
        (None, "", False, False, True),
        (None, None, False, False, False),
    ]
    df = spark.createDataFrame([(o, n) for o, n, *_ in cases], "old string, new string")
    out = df.select(
        *[
            changed(lambda a: F.col("old"), lambda a: F.col("new"), ["email"], rule).alias(rule)
            for rule in ("strict", "blank", "null_safe")
        ]
    ).collect()
    assert [tuple(r) for r in out] == [tuple(c[2:]) for c in cases]


def test_type3_moves_previous_on_any_change(spark):
    dim = spark.createDataFrame([], "customer_id long, first_name string, last_name string, email string, "
                                    "previous_email string, street string, city string, state string, "
                                    "country string, update_timestamp timestamp_ntz")
    staged = spark.createDataFrame(
        [
            (1, *person("john.doe@example.com"), "f1.csv", 2, T1),
            (1, *person("john.doe2@example.com"), "f2.csv", 2, T2),
            (1, *person("john.doe2@example.com", city="Boston"), "f3.csv", 2, T3),
        ],
        STAGED,
    )
    any_change = scd.type3_load(dim, staged).collect()
    assert [(r.email, r.previous_email, r.update_timestamp) for r in any_change] == [
        ("john.doe2@example.com", "john.doe2@example.com", T3)
    ]
    own = scd.type3_load(dim, staged, prev_mode="own_change").collect()
    assert [(r.email, r.previous_email) for r in own] == [("john.doe2@example.com", "john.doe@example.com")]


def test_duplicate_and_null_keys_in_one_batch(spark):
    dim = spark.createDataFrame([(5, *person("old@x"), T0)], dimension_schema(CUSTOMER))
    staged = spark.createDataFrame(
        [
            (5, *person("first@x"), "f.csv", 2, T1),
            (5, *person("last@x"), "f.csv", 3, T1),
            (5, *person("last@x"), "f.csv", 3, T1),  # the same line loaded twice
            (None, *person("n1@x"), "f.csv", 4, T1),
            (None, *person("n1@x"), "f.csv", 5, T1),
            (9, *person("new@x"), "f.csv", 6, T1),
            (9, *person("newer@x"), "f.csv", 7, T1),
        ],
        STAGED,
    )
    rows = sorted(spark_rows(scd.type1_load(dim, staged)), key=lambda r: (r[0] is None, r[0] or 0, r[3]))
    assert [(r[0], r[3], r[8]) for r in rows] == [
        (5, "last@x", T1),
        (9, "newer@x", T1),
        (None, "n1@x", T1),
        (None, "n1@x", T1),
    ]
    every = spark_rows(scd.type1_load(dim, staged, insert_every_new_row=True))
    assert sorted(r[3] for r in every if r[0] == 9) == ["new@x", "newer@x"]


def test_empty_batch_changes_nothing(spark):
    dim = spark.createDataFrame([(5, *person("old@x"), T0), (None, *person("n@x"), T0)], dimension_schema(CUSTOMER))
    staged = spark.createDataFrame([], STAGED)
    assert_same(spark_rows(scd.type1_load(dim, staged)), spark_rows(dim))


def test_update_and_delete_where(spark):
    dim = spark.createDataFrame(
        [(136, None, "Roe", None, None, None, None, None, T0), (0, "Guest", None, None, None, None, None, None, T0)],
        dimension_schema(CUSTOMER),
    )
    kept = mg.delete_where(dim, (F.col("customer_id") == 136) & (F.col("first_name") == "Kim"))
    assert kept.count() == 2
    gone = mg.delete_where(dim, (F.col("customer_id") == 0) & (F.col("first_name") == "Guest"))
    assert [r.customer_id for r in gone.collect()] == [136]
    upd = mg.update_where(dim, F.col("customer_id") == 136, {"first_name": F.lit("Mirela")}).collect()
    assert {(r.customer_id, r.first_name, r.update_timestamp) for r in upd} == {(136, "Mirela", T0), (0, "Guest", T0)}


def test_change_feed_and_type2_history(spark):
    """Insert 41007, update 72, delete 73, then version the feed."""
    base = [(72, "Ann", "A", "a@x", "s", "c", "st", "co", T0), (73, "Ann", "B", "b@x", "s", "c", "st", "co", T0)]
    before = spark.createDataFrame(base, dimension_schema(CUSTOMER))
    after = spark.createDataFrame(
        [
            (72, "Mirela", "A", "a@x", "s", "c", "st", "co", T1),
            (41007, "Mirela", "Kovar", "mirela@post.example", "8 Weaver Row", "Norrby",
             "Upland", "Sweden", T1),
        ],
        dimension_schema(CUSTOMER),
    )
    feed = ch.capture_changes(before, after)
    got = {(r.customer_id, r.first_name, r.update_timestamp, r.change_action, r.change_is_update) for r in feed.collect()}
    assert got == {
        (72, "Ann", T0, "DELETE", True),
        (72, "Mirela", T1, "INSERT", True),
        (73, "Ann", T0, "DELETE", False),
        (41007, "Mirela", T1, "INSERT", False),
    }
    history = spark.createDataFrame([(*r[:8], T0, OPEN_END, True) for r in base], history_schema(CUSTOMER))
    change_set = vs.scd2_change_set(feed, history, T2)
    got = {(r.customer_id, r.first_name, r.start_time, r.end_time, r.is_current, r.dml_type) for r in change_set.collect()}
    assert got == {
        (72, None, T0, T1, False, "U"),
        (72, "Mirela", T1, OPEN_END, True, "I"),
        (73, None, T0, T2, False, "D"),
        (41007, "Mirela", T1, OPEN_END, True, "I"),
    }
    merged = vs.merge_change_set(history, change_set)
    got = {(r.customer_id, r.first_name, r.start_time, r.end_time, r.is_current) for r in merged.collect()}
    assert got == {
        (72, "Ann", T0, T1, False),
        (72, "Mirela", T1, OPEN_END, True),
        (73, "Ann", T0, T2, False),
        (41007, "Mirela", T1, OPEN_END, True),
    }


def test_type4_versions_overlap(spark):
    """Type 4 starts the new version at its update time and ends the old at run time."""
    history = spark.createDataFrame([], history_schema(CUSTOMER))
    feed1 = spark.createDataFrame(
        [(1, *person("john.doe@example.com"), T1, "INSERT", False)],
        dimension_schema(CUSTOMER).add("change_action", "string").add("change_is_update", "boolean"),
    )
    h1 = vs.merge_change_set(history, vs.scd4_change_set(feed1, history, T1))
    feed2 = spark.createDataFrame(
        [
            (1, *person("john.doe@example.com"), T1, "DELETE", True),
            (1, *person("john.doe2@example.com"), T2, "INSERT", True),
        ],
        feed1.schema,
    )
    h2 = vs.merge_change_set(h1, vs.scd4_change_set(feed2, h1, T3))
    got = sorted((r.email, r.start_time, r.end_time, r.is_current) for r in h2.collect())
    assert got == [
        ("john.doe2@example.com", T2, OPEN_END, True),
        ("john.doe@example.com", T1, T3, False),
    ]


def test_merge_by_key(spark):
    target = spark.createDataFrame(
        [(1, *person("a@x"), T0), (2, *person("b@x"), T0), (None, *person("n@x"), T0)], dimension_schema(CUSTOMER)
    )
    source = spark.createDataFrame(
        [(1, *person("a@x")), (2, *person("B@x")), (3, *person("c@x")), (None, *person("n@x"))],
        "customer_id long, first_name string, last_name string, email string, street string, city string, "
        "state string, country string",
    )
    out = mg.merge_by_key(target, source, "customer_id", list(CUSTOMER.attributes), "blank", F.lit(T1).cast("timestamp_ntz"), "update_timestamp")
    got = sorted(((r.customer_id, r.email, r.update_timestamp) for r in out.collect()), key=repr)
    assert got == sorted(
        [(1, "a@x", T0), (2, "B@x", T1), (3, "c@x", T1), (None, "n@x", T0), (None, "n@x", T1)], key=repr
    )


def test_change_sets_date_null_keys_per_set(spark):
    """Plain inserts without a key are dated within their own change set."""
    schema = dimension_schema(CUSTOMER).add("change_action", "string").add("change_is_update", "boolean").add(
        "commit_time", "timestamp_ntz"
    )
    feed = spark.createDataFrame(
        [
            (None, *person("n1@x"), T0, "INSERT", False, T1),
            (None, *person("n2@x"), T1, "INSERT", False, T2),
            (7, *person("k1@x"), T0, "INSERT", False, T1),
            (7, *person("k1@x"), T0, "DELETE", True, T2),
            (7, *person("k2@x"), T2, "INSERT", True, T2),
        ],
        schema,
    )
    history = spark.createDataFrame([], history_schema(CUSTOMER))
    out = vs.apply_change_groups(history, feed)
    got = sorted(((r.customer_id, r.email, r.start_time, r.end_time, r.is_current) for r in out.collect()), key=repr)
    assert got == sorted(
        [
            (None, "n1@x", T0, OPEN_END, True),
            (None, "n2@x", T1, OPEN_END, True),
            (7, "k1@x", T0, T2, False),
            (7, "k2@x", T2, OPEN_END, True),
        ],
        key=repr,
    )


def test_version_dating_extends_its_frame_row_by_row(spark, small_dir):
    """No frame reaches to the end of the partition, which Spark would compute anew for each row."""
    from chronodim.plans import versioning

    plan = versioning.scd2_insert_versions(spark, small_dir)._jdf.queryExecution().toString().lower()
    assert "window" in plan and "unboundedfollowing" not in plan


def test_keyless_inserts_of_two_change_sets_stay_apart(spark):
    """Two equal new rows without a key, committed at different times, are two versions."""
    rows = [(None, "Ida", "B", "i@x", "s", "c", "st", "co", T1, "INSERT", False, t) for t in (T1, T2)]
    columns = [*dimension_schema(CUSTOMER).names, CUSTOMER.action, CUSTOMER.is_update, CUSTOMER.commit]
    types = ["long", *["string"] * 7, "timestamp_ntz", "string", "boolean", "timestamp_ntz"]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(columns, types)))
    history = spark.createDataFrame([], history_schema(CUSTOMER))
    assert vs.apply_change_groups(history, feed).count() == 2
