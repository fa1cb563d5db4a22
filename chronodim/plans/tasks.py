"""Reports over the run log of the scheduled dimension jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronodim.functions.timeutil import exact_seconds_between, ts_literal, whole_seconds_between
from chronodim.sources.tables import read_table

PENDING_AS_OF = dt.datetime(2024, 12, 31, 23, 58, 0)
OUTCOMES = ("SUCCEEDED", "FAILED", "SKIPPED", "CANCELLED")
# Counts a successful Type 1 load writes into its status text.
UPDATED_PATTERN = r"(\d+) rows updated"
INSERTED_PATTERN = r"(\d+) rows inserted"


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "task_runs")


def pending_runs(runs: DataFrame, now) -> DataFrame:
    """Scheduled, not yet run executions with whole seconds until each is due."""
    now_col = ts_literal(now) if isinstance(now, (dt.datetime, str)) else now
    return runs.where(F.col("state") == "SCHEDULED").select(
        "run_id",
        whole_seconds_between(now_col, F.col("scheduled_time")).alias("next_run_seconds"),
        "scheduled_time",
        "task_name",
        "schema_name",
        "state",
    )


def task_pending_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled runs and the seconds remaining until each is due."""
    return pending_runs(_runs(spark, base_dir), PENDING_AS_OF)


def task_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per task: runs by outcome, run durations and the last success."""
    runs = _runs(spark, base_dir)
    duration = F.when(
        F.col("query_start_time").isNotNull() & F.col("completed_time").isNotNull(),
        exact_seconds_between(F.col("query_start_time"), F.col("completed_time")),
    )
    outcome_counts = [F.count_if(F.col("state") == s).cast("long").alias(s.lower()) for s in OUTCOMES]
    return runs.groupBy("schema_name", "task_name").agg(
        F.count("*").alias("runs"),
        *outcome_counts,
        F.avg(duration).alias("avg_duration_seconds"),
        F.max(duration).alias("max_duration_seconds"),
        F.max(F.when(F.col("state") == "SUCCEEDED", F.col("completed_time"))).alias("last_success"),
    )


def task_failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed runs by task and message, with the task's longest failure streak.

    Streaks are runs of consecutive FAILED rows in schedule order per task:
    a running count of non-failures numbers the streaks (gaps and islands).
    """
    runs = _runs(spark, base_dir)
    task = ["schema_name", "task_name"]
    w = Window.partitionBy(*task).orderBy("scheduled_time", "run_id")
    failed = F.col("state") == "FAILED"
    marked = runs.withColumn(
        "_island", F.sum(F.when(failed, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    streaks = (
        marked.where(failed)
        .groupBy(*task, "_island")
        .agg(F.count("*").alias("_len"))
        .groupBy(*task)
        .agg(F.max("_len").alias("longest_streak"))
    )
    groups = runs.where(failed).groupBy(*task, "error_message").agg(
        F.count("*").alias("failures"),
        F.min("scheduled_time").alias("first_failed"),
        F.max("scheduled_time").alias("last_failed"),
    )
    return groups.join(streaks, task, "left").select(
        *task, "error_message", "failures", "first_failed", "last_failed", F.col("longest_streak").cast("long")
    )


def task_reported_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts reported by successful Type 1 loads, summed per schema and day."""
    runs = _runs(spark, base_dir)
    updated = F.regexp_extract(F.col("return_value"), UPDATED_PATTERN, 1)
    inserted = F.regexp_extract(F.col("return_value"), INSERTED_PATTERN, 1)
    ok = (
        (F.col("state") == "SUCCEEDED")
        & (F.col("task_name") == "type1_load")
        & F.col("return_value").rlike(UPDATED_PATTERN)
        & F.col("return_value").rlike(INSERTED_PATTERN)
    )
    return runs.where(ok).groupBy("schema_name", F.to_date("scheduled_time").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.sum(updated.cast("long")).alias("rows_updated"),
        F.sum(inserted.cast("long")).alias("rows_inserted"),
    )


def compare_load_counts(recorded: DataFrame, reports: DataFrame) -> DataFrame:
    """Recorded counts (file_time, rows_updated, rows_inserted) against load reports.

    The claims of all successful reports of a time are summed; reports whose text
    names no counts claim nothing. A time known to one side only has NULLs on the other.
    """
    text = F.col("return_value")
    claims = (F.col("state") == "SUCCEEDED") & text.rlike(UPDATED_PATTERN) & text.rlike(INSERTED_PATTERN)

    def claimed(pattern: str) -> Column:
        return F.sum(F.when(claims, F.regexp_extract(text, pattern, 1).cast("long")))

    reported = reports.groupBy(F.col("batch_time").alias("file_time")).agg(
        claimed(UPDATED_PATTERN).alias("reported_updated"), claimed(INSERTED_PATTERN).alias("reported_inserted")
    )
    agrees = (F.col("rows_updated") == F.col("reported_updated")) & (
        F.col("rows_inserted") == F.col("reported_inserted")
    )
    return recorded.join(reported, "file_time", "full").select(
        "file_time", "rows_updated", "rows_inserted", "reported_updated", "reported_inserted",
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def task_status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every task stands: tasks that never finished first, then by latest completion.

    Failures count from the task's last success on, found by a first aggregation, so
    no task's whole log is sorted. Only the final numbering sees all tasks together,
    one row for each.
    """
    runs = _runs(spark, base_dir)
    task = ["schema_name", "task_name"]
    place = F.struct("scheduled_time", "run_id")
    completed = F.when(F.col("completed_time").isNotNull(), F.struct("completed_time", "run_id"))
    tasks = runs.groupBy(*task).agg(
        F.min(F.when(F.col("state") == "SCHEDULED", F.col("scheduled_time"))).alias("next_run"),
        F.count_if(F.col("state") == "EXECUTING").alias("executing"),
        F.max("completed_time").alias("last_completed"),
        F.max_by("state", completed).alias("last_state"),
        F.max(F.when(F.col("state") == "SUCCEEDED", place)).alias("last_success"),
    )
    failures = (
        runs.where(F.col("state") == "FAILED")
        .join(tasks.select(*task, "last_success"), task)
        .where(F.col("last_success").isNull() | (place > F.col("last_success")))
        .groupBy(*task)
        .agg(F.count("*").alias("failures"))
    )
    order = Window.orderBy(F.col("last_completed").desc_nulls_first(), *task)
    return tasks.join(failures, task, "left").select(
        F.row_number().over(order).cast("long").alias("position"),
        *task,
        whole_seconds_between(ts_literal(PENDING_AS_OF), F.col("next_run")).alias("next_run_seconds"),
        "executing",
        "last_completed",
        "last_state",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures_since_success"),
    )
