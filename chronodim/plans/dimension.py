"""Jobs on the current-state dimension: Type 1, 3 and 4 loads and checks.

Loads start from the stored table and apply the staged batches in arrival
order, each batch stamped with its arrival time (see ``operators.scd``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronodim.functions.compare import changed
from chronodim.functions.text import simple_lower, strip_white_space
from chronodim.functions.timeutil import ts_literal
from chronodim.operators import merge as mg
from chronodim.operators import scd
from chronodim.operators import staging as st
from chronodim.operators.changes import undo_changes
from chronodim.session import new_work_dir
from chronodim.sources.tables import append_rows, dimension_schema, history_schema, read_table, write_table
from chronodim.spec import CUSTOMER


def _dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dim_customer")


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staged_customers")


def scd1_blank_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled Type 1 load: NULL reads as '' when detecting a change."""
    return scd.type1_load(_dim(spark, base_dir), _staged(spark, base_dir), CUSTOMER, "blank")


def scd1_strict_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad hoc Type 1 merge with plain inequality: changes to or from NULL alone are missed."""
    return scd.type1_load(_dim(spark, base_dir), _staged(spark, base_dir), CUSTOMER, "strict")


def scd1_null_safe_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 merge where NULL differs from every value, including ''."""
    return scd.type1_load(_dim(spark, base_dir), _staged(spark, base_dir), CUSTOMER, "null_safe")


def scd1_plain_merge_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 load as a plain MERGE behaves: every line of a new key is inserted.

    For a stored key with several lines in one batch the last line wins (a
    plain MERGE picks one arbitrarily); the change rule is the scheduled one.
    """
    return scd.type1_load(
        _dim(spark, base_dir), _staged(spark, base_dir), CUSTOMER, "blank", insert_every_new_row=True
    )


def scd1_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows updated and inserted by each batch of the scheduled Type 1 load."""
    return scd.type1_batch_counts(_dim(spark, base_dir), _staged(spark, base_dir), CUSTOMER, "blank")


def scd4_current_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 4 current table: every matched row overwritten and restamped."""
    return scd.type1_load(_dim(spark, base_dir), _staged(spark, base_dir), CUSTOMER, "always")


def scd3_previous_email_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 3: the stored email moves to previous_email whenever the row changes."""
    prev = read_table(spark, base_dir, "dim_customer_prev")
    out = scd.type3_load(prev, _staged(spark, base_dir), CUSTOMER, "previous_email", "email", "any_change")
    return out.select(*prev.columns)


def scd3_own_change_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 3 variant: previous_email moves only when the email itself changes."""
    prev = read_table(spark, base_dir, "dim_customer_prev")
    out = scd.type3_load(prev, _staged(spark, base_dir), CUSTOMER, "previous_email", "email", "own_change")
    return out.select(*prev.columns)


def scd3_previous_street_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 3 tracking the previous street, starting from the current dimension."""
    out = scd.type3_load(_dim(spark, base_dir), _staged(spark, base_dir), CUSTOMER, "previous_street", "street", "any_change")
    return out.select(CUSTOMER.key, *CUSTOMER.attributes, "previous_street", CUSTOMER.updated)


def change_detection_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staged row against each stored row of its key under the three change rules."""
    spec = CUSTOMER
    staged = st.unique_lines(_staged(spark, base_dir)).where(F.col(spec.key).isNotNull())
    dim = _dim(spark, base_dir).where(F.col(spec.key).isNotNull()).select(
        F.col(spec.key).alias("_dk"),
        F.col(spec.updated).alias("dim_update_timestamp"),
        *[F.col(a).alias(f"_d_{a}") for a in spec.attributes],
    )
    j = staged.join(dim, staged[spec.key] == dim["_dk"])
    attrs = list(spec.attributes)

    def old(a: str):
        return F.col(f"_d_{a}")

    new = F.col
    return j.select(
        "source_file",
        "file_time",
        "line_no",
        spec.key,
        "dim_update_timestamp",
        changed(old, new, attrs, "strict").alias("strict_changed"),
        changed(old, new, attrs, "blank").alias("blank_changed"),
        changed(old, new, attrs, "null_safe").alias("null_safe_changed"),
    )


def append_staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows appended without a key check, stamped with their file's arrival."""
    spec = CUSTOMER
    dim = _dim(spark, base_dir)
    rows = st.unique_lines(_staged(spark, base_dir)).select(spec.key, *spec.attributes, "file_time")
    return append_rows(dim, rows, {spec.updated: F.col("file_time")})


def email_normalize_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails trimmed and lower-cased in place; timestamps untouched."""
    dim = _dim(spark, base_dir)
    return mg.update_where(dim, F.col("email").isNotNull(), {"email": simple_lower(strip_white_space(F.col("email")))})


def guest_row_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove placeholder guest rows: key 0 and first name exactly 'Guest'."""
    dim = _dim(spark, base_dir)
    return mg.delete_where(dim, (F.col(CUSTOMER.key) == 0) & (F.col("first_name") == "Guest"))


def single_row_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys stored exactly once (NULL keys form one group)."""
    counts = mg.key_counts(_dim(spark, base_dir), CUSTOMER.key)
    return counts.where(F.col("row_count") == 1)


def dimension_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys stored more than once, and the NULL key, with their value variants."""
    spec = CUSTOMER
    dim = _dim(spark, base_dir)
    g = dim.groupBy(spec.key).agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*spec.attributes)).alias("variants"),
        F.max(spec.updated).alias("latest_update"),
    )
    return g.where((F.col("rows") > 1) | F.col(spec.key).isNull())


def dimension_rollback(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension as it stood before the pending changes, to undo a bad load."""
    return undo_changes(_dim(spark, base_dir), read_table(spark, base_dir, "customer_changes"))


def dimension_first_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer tables set up from nothing, and everything staged loaded in one run.

    The load gives no update time, so rows take the column's default: the time of the
    run, read from the clock once.
    """
    spec = CUSTOMER
    folder = new_work_dir(spark, "first-load")
    customers = dimension_schema(spec)
    previous = T.StructType([*customers.fields, T.StructField("previous_email", T.StringType())])
    tables = {"dim_customer": customers, "customer_versions": history_schema(spec), "dim_customer_prev": previous}
    for name, schema in tables.items():
        write_table(spark.createDataFrame([], schema), f"{folder}/{name}")
    run_time = dt.datetime.now(dt.UTC)

    staged = st.unique_lines(_staged(spark, base_dir), spec.key, *spec.attributes)
    row = F.struct(*spec.attributes)
    latest = (
        staged.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.max_by(row, F.struct("file_time", "source_file", "line_no")).alias("row"))
        .select(spec.key, "row.*")
    )
    unkeyed = staged.where(F.col(spec.key).isNull()).select(spec.key, *spec.attributes)
    empty = spark.read.parquet(f"{folder}/dim_customer")
    loaded = append_rows(empty, latest.unionByName(unkeyed), {spec.updated: ts_literal(run_time)})
    write_table(loaded, f"{folder}/dim_customer", mode="append")
    return spark.read.parquet(f"{folder}/dim_customer")
