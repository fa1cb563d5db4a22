"""Profiles of given customers, erasure, and tables rebuilt from files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from chronodim.plans import customers, rebuild
from chronodim.sources.tables import read_table
from chronodim.spec import OPEN_END
from helpers import assert_same, spark_rows

ERASED = """
WITH gone AS (SELECT customer_id FROM customer_changes WHERE change_action = 'DELETE' AND NOT change_is_update
              EXCEPT SELECT customer_id FROM dim_customer)
SELECT customer_id, CASE WHEN g THEN NULL ELSE first_name END, CASE WHEN g THEN NULL ELSE last_name END,
       CASE WHEN g THEN NULL ELSE email END, CASE WHEN g THEN NULL ELSE street END,
       city, state, country, start_time, end_time, is_current
FROM (SELECT *, coalesce(customer_id IN (SELECT customer_id FROM gone WHERE customer_id IS NOT NULL), false) AS g FROM ({history}))
"""


def test_profiles_of_given_customers_are_those_of_all(spark, small_dir):
    everyone = spark_rows(customers.customer_profile(spark, small_dir))
    ids = {r[0] for r in everyone[::7]} | {0, -5}
    given = customers.customer_profile(spark, small_dir, sorted(ids))
    plan = given._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [In(customer_id") == plan.count("FileScan") == 3
    assert_same(spark_rows(given), [r for r in everyone if r[0] in ids])
    assert customers.customer_profile(spark, small_dir, []).collect() == []


HEADER = "customer_id,first_name,last_name,email,street,city,state,country\n"


def _write(root, name, day, text):
    folder = root / f"source_file={name}" / f"file_time=2024-01-{day:02} 00%3A00%3A00"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text(text, newline="")


def test_files_are_loaded_in_two_runs_and_bad_ones_rejected(spark, tmp_path):
    """Made-up customer files with quotes, line breaks and malformed lines."""
    first, second = tmp_path / "1", tmp_path / "2"
    _write(first, "customer_a.csv", 1, HEADER + '1,Ann,"O""Hara, jr",a@x," 5 Elm\r\nSt ",,NY,\\N\n,No,Key,,,,,\n2,Bo,,,,,,\n2,Bob,,,,,,\n')
    _write(first, "customer_b.csv", 2, HEADER + "1,Changed,,,,,,\nx7,Not,a,number,,,,\n")
    _write(first, "customer_c.csv", 3, HEADER + "3,Too,few\n")
    _write(first, "orders.csv", 3, "order_id\n9\n")
    _write(second, "customer_d.csv", 5, HEADER + "1,Ann,,a@x,,,,\n2,Bob,,,,,,\n4,New,,,,,,\n")
    database = rebuild.create_tables(spark)
    for root in (first, second, tmp_path / "1/source_file=orders.csv/empty"):
        root.mkdir(exist_ok=True)
        rebuild.load_staged(spark, database, rebuild.stage_files(spark, database, str(root)))
        assert spark.table(f"{database}.staging").isEmpty()
    jan = [dt.datetime(2024, 1, n) for n in range(10)[1:]]
    assert Counter(spark_rows(spark.table(f"{database}.customer_history"))) == Counter([
        (1, "Ann", 'O"Hara, jr', "a@x", " 5 Elm\r\nSt ", None, "NY", "\\N", jan[0], jan[4], False),
        (1, "Ann", None, "a@x", None, None, None, None, jan[4], OPEN_END, True),
        (2, "Bob", None, None, None, None, None, None, jan[0], OPEN_END, True),
        (4, "New", None, None, None, None, None, None, jan[4], OPEN_END, True),
    ])
    assert {(r.source_file, r.bad_lines) for r in spark.table(f"{database}.rejected_files").collect()} == {
        ("customer_b.csv", 1), ("customer_c.csv", 1)
    }
    loads = spark.table(f"{database}.loads").orderBy("loaded_at").collect()
    assert [tuple(r)[:3] for r in loads] == [(1, 0, 3), (1, 1, 1), (0, 0, 0)]
    assert all(r.loaded_at for r in loads)
    assert spark.table(f"{database}.customer").count() == 4


@pytest.mark.parametrize("table", ["dim_customer", "customer_versions"])
def test_profiles_without_a_table_of_rows(spark, small_dir, tmp_path, table):
    for name in ("dim_customer", "customer_versions", "purchase_facts"):
        rows = read_table(spark, small_dir, name)
        (rows.where("false") if name == table else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert customers.customer_profile(spark, str(tmp_path)).where("purchases > 0").count() > 0


def test_both_tables_are_loaded_from_staged_rows_gathered_once(spark, tmp_path, monkeypatch):
    """A made-up file with one customer; the rows are kept while both tables are written."""
    seen = []

    def watch(module, name):
        called = getattr(module, name)

        def watched(dim, staged, *args, **kwargs):
            seen.append((staged, staged.storageLevel.useMemory))
            return called(dim, staged, *args, **kwargs)

        monkeypatch.setattr(module, name, watched)

    watch(rebuild.scd, "type1_load")
    watch(rebuild.vs, "type1_change_events")
    folder = tmp_path / "source_file=customer_1.csv" / "file_time=2024-01-01 00%3A00%3A00"
    folder.mkdir(parents=True)
    (folder / "part.csv").write_text("id,a,b,c,d,e,f,g\n1,Ann,Roe,a@example.org,,,,\n")
    assert [r.first_name for r in rebuild.rebuild_from_files(spark, str(tmp_path)).collect()] == ["Ann"]
    assert [kept for _, kept in seen] == [True, True] and seen[0][0] is seen[1][0]
    assert not seen[0][0].storageLevel.useMemory
