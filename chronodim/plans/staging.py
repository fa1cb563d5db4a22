"""Jobs over staged customer rows: batch counts, quality, lateness, duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronodim.functions.text import is_all_upper, is_padded
from chronodim.functions.timeutil import floor_seconds_between
from chronodim.operators import staging as st
from chronodim.operators.known import known_history
from chronodim.sources.tables import read_table
from chronodim.spec import CUSTOMER

# A timestamp written into a landing file name: customer_ then yyyyMMddHHmmss.
NAME_TIME_PATTERN = r"customer_(\d{14})"
LATE_FILE_SECONDS = 3600


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staged_customers")


def staging_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULL keys, distinct keys and rows of repeated keys per loaded file."""
    spec = CUSTOMER
    rows = st.unique_lines(_staged(spark, base_dir), spec.key)
    per_key = rows.groupBy("source_file", "file_time", spec.key).agg(F.count("*").alias("_n"))
    keyed = F.col(spec.key).isNotNull()
    return per_key.groupBy("source_file", "file_time").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.sum(F.when(~keyed, F.col("_n")).otherwise(0)).cast("long").alias("null_key_rows"),
        F.count_if(keyed).cast("long").alias("distinct_keys"),
        F.sum(F.when(keyed & (F.col("_n") > 1), F.col("_n")).otherwise(0)).cast("long").alias("duplicate_key_rows"),
    )


def staging_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs, empty strings, padded, upper-case and over-long values per file and column."""
    spec = CUSTOMER
    rows = st.unique_lines(_staged(spark, base_dir))
    pairs = ", ".join(f"'{a}', {a}" for a in spec.attributes)
    long_form = rows.select(
        "source_file", "file_time", F.expr(f"stack({len(spec.attributes)}, {pairs}) AS (column_name, v)")
    )
    v = F.col("v")
    padded = is_padded(v)
    all_upper = is_all_upper(v)
    return long_form.groupBy("source_file", "file_time", "column_name").agg(
        F.count_if(v.isNull()).cast("long").alias("nulls"),
        F.count_if(v == "").cast("long").alias("blanks"),
        F.count_if(padded).cast("long").alias("padded"),
        F.count_if(all_upper).cast("long").alias("all_upper"),
        F.count_if(F.char_length(v) > 200).cast("long").alias("over_200"),
    )


def name_time(source_file: Column) -> Column:
    """The time written in a landing file's name; NULL if there is none."""
    matches = F.regexp_extract_all(source_file, F.lit(NAME_TIME_PATTERN), 1)
    name_digits = F.element_at(matches, -1)
    return F.when(
        F.size(matches) > 0,
        F.try_to_timestamp(name_digits, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz"),
    )


def file_batches(staged: DataFrame) -> DataFrame:
    """Distinct ``(source_file, file_time)`` with the time written in the file name."""
    batches = staged.select("source_file", "file_time").distinct()
    return batches.withColumn("name_time", name_time(F.col("source_file")))


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged files that arrived more than an hour after the time in their name.

    ``out_of_order`` asks whether any batch with a later name time arrived
    earlier. That is a prefix maximum over arrival time, computed in two levels
    (within each arrival day, then across days) so no task sees all files.
    """
    batches = file_batches(_staged(spark, base_dir)).where(F.col("name_time").isNotNull())
    groups = (
        batches.groupBy("file_time")
        .agg(F.max("name_time").alias("_g_max"))
        .withColumn("_day", F.to_date("file_time"))
    )
    earlier_in_day = Window.partitionBy("_day").orderBy("file_time").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_prev_in_day", F.max("_g_max").over(earlier_in_day))
    days = groups.groupBy("_day").agg(F.max("_g_max").alias("_day_max"))
    days = days.withColumn(
        "_before_day",
        F.max("_day_max").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
    )
    groups = groups.join(days.select("_day", "_before_day"), "_day").select(
        "file_time", F.greatest("_prev_in_day", "_before_day").alias("_earlier_max")
    )
    delay = floor_seconds_between(F.col("name_time"), F.col("file_time"))
    return (
        batches.join(groups, "file_time")
        .withColumn("delay_seconds", delay)
        .where(F.col("delay_seconds") > LATE_FILE_SECONDS)
        .select(
            "source_file",
            "file_time",
            "name_time",
            "delay_seconds",
            F.coalesce(F.col("_earlier_max") > F.col("name_time"), F.lit(False)).alias("out_of_order"),
        )
    )


def staging_dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file batch, the last line of each key plus every NULL-key row."""
    spec = CUSTOMER
    staged = _staged(spark, base_dir)
    keyed = st.latest_per_key(staged, ["source_file", "file_time"], spec, order=["line_no"])
    unkeyed = st.null_key_rows(staged, spec)
    return keyed.unionByName(unkeyed.select(*keyed.columns)).select(*staged.columns)


def staging_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys sent more than once in one file batch with differing attribute values."""
    spec = CUSTOMER
    rows = st.unique_lines(_staged(spark, base_dir), spec.key, *spec.attributes).where(F.col(spec.key).isNotNull())
    per_key = rows.groupBy("source_file", "file_time", spec.key).agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*spec.attributes)).alias("variants"),
        F.max("line_no").alias("last_line"),
    )
    return per_key.where(F.col("variants") > 1)


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and approximate distinct customers per arrival day (HLL, 1% standard error)."""
    spec = CUSTOMER
    rows = st.unique_lines(_staged(spark, base_dir))
    return rows.groupBy(F.to_date("file_time").alias("file_date")).agg(
        F.count("*").alias("exact_rows"),
        F.approx_count_distinct(spec.key, 0.01).alias("approx_customers"),
    )


def approx_top_staged_keys(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers appearing in the most staged rows.

    Counts are exact (a map-side combined aggregation), which meets any
    error bound; the top ``k`` is taken per partition and merged.
    """
    spec = CUSTOMER
    rows = st.unique_lines(_staged(spark, base_dir), spec.key).where(F.col(spec.key).isNotNull())
    counts = rows.groupBy(spec.key).agg(F.count("*").alias("estimated_rows"))
    return counts.orderBy(F.col("estimated_rows").desc(), F.col(spec.key)).limit(k)


def effective_dating_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """A full version history from all staged rows in one pass."""
    spec = CUSTOMER
    staged = _staged(spark, base_dir)
    kept = st.latest_per_key(staged, ["source_file", "file_time"], spec, order=["line_no"])
    dated = st.date_versions(kept, spec.key, "file_time", spec)
    return dated.select(*spec.history_columns)


def history_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history by the time files were written, and from when to when each version was held.

    A late or resent file so corrects the past without hiding what was known before. Rows
    without a key and files without a time in their name are left out.
    """
    dated = _staged(spark, base_dir).withColumn("name_time", name_time(F.col("source_file")))
    return known_history(dated, "name_time", "file_time", ["source_file", "line_no"])
