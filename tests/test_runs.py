"""Scheduled runs that stop half-way are repeated, and late rows are applied in their place."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from chronodim.operators import scd
from chronodim.plans import runs
from chronodim.sources.tables import read_table
from helpers import assert_same, spark_rows


@pytest.fixture
def tables(spark, small_dir, tmp_path):
    """A folder with the small tables, its staged rows still to come."""
    for name in ("dim_customer", "customer_versions", "customer_changes"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _stage(rows, folder):
    rows.write.mode("append").parquet(f"{folder}/staged_customers.parquet")


def test_late_rows_give_the_result_of_one_load(spark, small_dir, tables):
    staged = read_table(spark, small_dir, "staged_customers")
    odd = F.col("line_no") % 2 == 1
    for part in (staged.where(odd), staged.where(~odd)):
        _stage(part, tables)
        runs.scheduled_type1_run(spark, tables, f"{tables}/out")
    dim = read_table(spark, small_dir, "dim_customer")
    found = runs.current(spark, f"{tables}/out", "dim_customer")
    assert_same(spark_rows(found), spark_rows(scd.type1_load(dim, staged)))
    counts = runs.current(spark, f"{tables}/out", "load_counts")
    assert_same(spark_rows(counts), spark_rows(scd.type1_batch_counts(dim, staged)))
