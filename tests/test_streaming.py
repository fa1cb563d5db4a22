"""Streams equal the batch jobs, also when batches are split, restarted or replayed."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import functions as F

from chronodim.operators import scd
from chronodim.operators import versioning as vs
from chronodim.sources.tables import read_table
from helpers import assert_same, spark_rows


def _split_source(spark, staged, folder):
    """Write staged rows as one file per arrival, the newest arrival split over two files."""
    times = sorted(r[0] for r in staged.select("file_time").distinct().collect())
    for i, t in enumerate(times):
        part = staged.where(F.col("file_time") == F.lit(t))
        if t == times[-1]:
            part.where(F.col("line_no") % 2 == 0).coalesce(1).write.parquet(f"{folder}/part-{i:04d}-a")
            part.where(F.col("line_no") % 2 == 1).coalesce(1).write.parquet(f"{folder}/part-{i:04d}-b")
        else:
            part.coalesce(1).write.parquet(f"{folder}/part-{i:04d}")
    return times


def _stream(spark, folder, schema):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_a_key_with_many_change_sets_leaves_other_versions_alone(spark, small_dir):
    """Made-up feed: one customer changes in six sets, another in one, the rest never."""
    from datetime import datetime

    history = read_table(spark, small_dir, "customer_versions")
    feed = read_table(spark, small_dir, "customer_changes")
    current = history.where("is_current AND customer_id > 0")
    keys = sorted(r.customer_id for r in current.select("customer_id").distinct().collect())[:2]
    row = feed.where("customer_id IS NOT NULL").first().asDict()
    sets = [(keys[0], datetime(2030, 1, n)) for n in range(1, 7)] + [(keys[1], datetime(2030, 1, 3))]
    made = [
        row | {"customer_id": key, "email": f"{at:%d}@example.org", "update_timestamp": at, "commit_time": at,
               "change_action": "INSERT", "change_is_update": True}
        for key, at in sets
    ]
    made = spark.createDataFrame([tuple(r[c] for c in feed.columns) for r in made], feed.schema)
    expected = history
    for at in sorted({at for _, at in sets}):
        part = made.where(F.col("commit_time") == F.lit(at))
        expected = vs.merge_change_set(expected, vs.scd2_change_set(part, expected, at)).checkpoint()
    assert_same(spark_rows(vs.apply_change_groups(history, made)), spark_rows(expected))


def test_a_thousand_change_sets_of_one_key_are_one_query(spark, small_dir):
    """Made-up feed: one new customer, changed every hour; each version ends where the next begins."""
    from datetime import datetime, timedelta

    history = read_table(spark, small_dir, "customer_versions").where("false")
    feed = read_table(spark, small_dir, "customer_changes")
    row = feed.where("customer_id IS NOT NULL").first().asDict()
    times = [datetime(2030, 1, 1) + timedelta(hours=n) for n in range(1000)]
    made = []
    for n, at in enumerate(times):
        both = row | {"customer_id": 7, "update_timestamp": at, "commit_time": at, "change_is_update": n > 0}
        made.append(both | {"email": f"{n}@example.org", "change_action": "INSERT"})
        if n:
            made.append(both | {"email": f"{n - 1}@example.org", "change_action": "DELETE"})
    made = spark.createDataFrame([tuple(r[c] for c in feed.columns) for r in made], feed.schema)
    found = vs.apply_change_groups(history, made).orderBy("start_time").collect()
    assert [(r.email, r.start_time, r.is_current) for r in found] == [
        (f"{n}@example.org", at, n == 999) for n, at in enumerate(times)
    ]
    assert [r.end_time for r in found[:-1]] == times[1:]


CSV_SCHEMA = (
    "customer_id long, first_name string, last_name string, email string, street string, "
    "city string, state string, country string"
)
HEADER = "customer_id,first_name,last_name,email,street,city,state,country\n"


def _write(path, text):
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)


def test_unique_key_check_fails_on_repeats(spark):

    from chronodim.operators import staging as st

    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 1), (None, "c", 1), (None, "d", 1)], "customer_id long, first_name string, batch int")
    with pytest.raises(Exception):
        st.require_unique_keys(rows, ["batch"]).collect()
    assert st.require_unique_keys(rows.where("first_name != 'b'"), ["batch"]).count() == 3


def test_scheduled_runs_consume_once(spark, small_dir):
    from chronodim.plans import runs, versioning

    out = tempfile.mkdtemp(prefix="runs-")
    assert runs.scheduled_type1_run(spark, small_dir, out) == 0
    assert runs.scheduled_type1_run(spark, small_dir, out) == 1
    dim = read_table(spark, small_dir, "dim_customer")
    staged = read_table(spark, small_dir, "staged_customers")
    assert_same(spark_rows(runs.current(spark, out, "dim_customer")), spark_rows(scd.type1_load(dim, staged)))
    second_counts = runs._store(spark, out).read("load_counts", 1)
    assert second_counts.count() == 0
    runs.type2_refresh_run(spark, small_dir, out)
    runs.type2_refresh_run(spark, small_dir, out)
    assert_same(
        spark_rows(runs.current(spark, out, "customer_versions")),
        spark_rows(versioning.scd2_history_merge(spark, small_dir)),
    )


def _parts(df, parts):
    """The table's rows dealt over ``parts`` without regard to batches."""
    dealt = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(dealt == n) for n in range(parts)]


def test_type_runs_equal_batch_jobs(spark, small_dir):
    from chronodim.plans import dimension, runs, versioning

    out2, out3, out4 = (tempfile.mkdtemp(prefix=f"runs{i}-") for i in (2, 3, 4))
    for _ in range(2):
        runs.type2_chain_run(spark, small_dir, out2)
        runs.scheduled_type3_run(spark, small_dir, out3)
        runs.type4_chain_run(spark, small_dir, out4)
    assert_same(spark_rows(runs.current(spark, out2, "customer_versions")), spark_rows(versioning.type2_end_to_end(spark, small_dir)))
    assert_same(spark_rows(runs.current(spark, out3, "dim_customer_prev")), spark_rows(dimension.scd3_previous_email_load(spark, small_dir)))
    assert_same(spark_rows(runs.current(spark, out4, "customer_history")), spark_rows(versioning.type4_end_to_end(spark, small_dir)))
    assert_same(spark_rows(runs.current(spark, out4, "dim_customer")), spark_rows(dimension.scd4_current_upsert(spark, small_dir)))
    assert runs._store(spark, out2).read("customer_changes", 1).count() == 0
