"""Rebuilding the customer tables from nothing but the CSV files that once filled them.

The tables live in a database of their own, declared in SQL with their columns and
defaults. Each load reads the files waiting below a folder, merges them into the
customer table, versions what changed, and leaves the staging table empty for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chronodim.operators import scd
from chronodim.operators import versioning as vs
from chronodim.operators.staging import one_line_per_batch
from chronodim.session import new_work_dir
from chronodim.sources import landing as ld
from chronodim.sources.tables import as_view, truncate_table
from chronodim.spec import CUSTOMER

_CUSTOMER = ", ".join([f"{CUSTOMER.key} BIGINT", *(f"{a} STRING" for a in CUSTOMER.attributes)])
TABLES = {
    "staging": f"{_CUSTOMER}, source_file STRING, file_time TIMESTAMP_NTZ, line_no BIGINT",
    "customer": f"{_CUSTOMER}, update_timestamp TIMESTAMP_NTZ",
    "customer_history": f"{_CUSTOMER}, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, is_current BOOLEAN",
    "rejected_files": "source_file STRING, file_time TIMESTAMP_NTZ, bad_lines BIGINT, first_bad_line STRING",
    "loads": "files BIGINT, rows_updated BIGINT, rows_inserted BIGINT, loaded_at TIMESTAMP_NTZ DEFAULT localtimestamp()",
}


def create_tables(spark: SparkSession, folder: str | None = None) -> str:
    """A new database with the empty customer tables, stored below ``folder``; returns its name."""
    name = f"customers_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder or new_work_dir(spark, 'customers')}'")
    for table, columns in TABLES.items():
        spark.sql(f"CREATE TABLE {name}.{table} ({columns}) USING parquet")
    return name


def stage_files(spark: SparkSession, database: str, root: str, pattern: str = ld.CUSTOMER_FILE_PATTERN) -> int:
    """Load the CSV files below ``root`` into the staging table; returns how many.

    Files lie in folders ``source_file=.../file_time=...``, as a partitioned write lays them
    out. A file with a malformed line is rejected as a whole and reported in
    ``rejected_files``. Empty fields load as NULL, all other values as they are.
    """
    if ld.list_files(spark, root).isEmpty():
        return 0
    read = ld.read_partitioned(spark, root, pattern)
    folder = new_work_dir(spark, "incoming")
    read.write.parquet(folder)
    incoming = spark.read.parquet(folder)
    file = ["source_file", "file_time"]
    rejected = incoming.where("bad_line IS NOT NULL").groupBy(*file).agg(
        F.count("*").alias("bad_lines"), F.min_by("bad_line", "line_no").alias("first_bad_line")
    )
    rejected.write.insertInto(f"{database}.rejected_files")
    # One row for each rejected file: sent to the lines, which then stay where they are.
    staged = incoming.join(F.broadcast(rejected.select(*file)), file, "left_anti").select(
        CUSTOMER.key, *(F.nullif(F.col(a), F.lit("")).alias(a) for a in CUSTOMER.attributes), *file, "line_no"
    )
    staged.write.insertInto(f"{database}.staging")
    return spark.table(f"{database}.staging").select(*file).distinct().count()


def load_staged(spark: SparkSession, database: str, files: int) -> None:
    """Merge the staged batches into the customer table and version every change.

    A row changes if any value differs, NULL included. The updated and inserted rows
    are counted while the table is written.
    """
    dim = spark.table(f"{database}.customer")
    # Both tables need each customer's batches in order, so they are gathered once.
    staged = one_line_per_batch(spark.table(f"{database}.staging")).repartition(CUSTOMER.key).persist()
    changes = f"{database}_changes"
    as_view(vs.type1_change_events(dim, staged, CUSTOMER, "null_safe"), changes)
    history = vs.version_events(spark.table(f"{database}.customer_history"), spark.table(changes))
    counts = Observation("load")
    loaded = scd.type1_load(dim, staged, CUSTOMER, "null_safe", counts=counts)

    # Tables can't be read while they are replaced, so both are written out first.
    folder = new_work_dir(spark, "loaded")
    try:
        for name, rows in (("customer", loaded), ("customer_history", history)):
            rows.write.parquet(f"{folder}/{name}")
    finally:
        staged.unpersist()
    for name in ("customer", "customer_history"):
        spark.read.parquet(f"{folder}/{name}").write.insertInto(f"{database}.{name}", overwrite=True)
    done = counts.get
    spark.sql(
        f"INSERT INTO {database}.loads (files, rows_updated, rows_inserted) "
        f"VALUES ({files}, {done['rows_updated']}, {done['rows_inserted']})"
    )
    truncate_table(spark, f"{database}.staging")


def rebuild_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The versioned history of all customers in the CSV files below ``root``."""
    database = create_tables(spark)
    load_staged(spark, database, stage_files(spark, database, root))
    return spark.table(f"{database}.customer_history")
