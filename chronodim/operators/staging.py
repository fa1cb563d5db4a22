"""Staging rows: copies, batches and per-batch duplicate keys.

A staged row is identified by ``(source_file, file_time, line_no)``; rows equal
in those three columns are copies of one line loaded twice. A load batch is all
rows sharing one ``file_time`` (one arrival), applied in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.functions.timeutil import open_end, to_micros
from chronodim.spec import CUSTOMER, DimensionSpec

LINE_ID = ("source_file", "file_time", "line_no")
BATCH_TIME = "file_time"


def unique_lines(staged: DataFrame, *columns: str) -> DataFrame:
    """Staged rows with copies of one line removed.

    Rows equal in ``(source_file, file_time, line_no)`` are copies of one line,
    identical in every column, so a hash aggregation (combined map-side) removes
    them. Given ``columns``, only these and the line's identity are read.
    """
    return (staged.select(*dict.fromkeys([*LINE_ID, *columns])) if columns else staged).distinct()


def latest_per_key(
    staged: DataFrame,
    group: list[str],
    spec: DimensionSpec = CUSTOMER,
    order: list[str] | None = None,
) -> DataFrame:
    """For each ``group`` and non-NULL key, the row with the greatest ``order``.

    Runs as a partial (map-side) aggregation, so a key repeated on many lines
    is collapsed before any shuffle. Returns ``group``, the key, the attributes
    and the ``order`` columns of the winning row.
    """
    order = order or ["source_file", "line_no"]
    keep = [c for c in [*spec.attributes, *order] if c not in group]
    # Rows that agree in the order are copies, so that the attributes after it never decide.
    winner = F.max(F.struct(*sorted(keep, key=lambda c: order.index(c) if c in order else len(order))))
    return (
        staged.where(F.col(spec.key).isNotNull())
        .groupBy(*group, spec.key)
        .agg(winner.alias("_w"))
        .select(*group, spec.key, *[F.col(f"_w.{c}").alias(c) for c in keep])
    )


def require_unique_keys(staged: DataFrame, group: list[str], spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The rows unchanged, failing the job when a non-NULL key repeats within ``group``.

    For loads that must reject a batch with conflicting lines instead of
    picking a winner. The check is a window count, evaluated with the rows.
    """
    w = Window.partitionBy(*group, spec.key)
    n = F.when(F.col(spec.key).isNotNull(), F.count("*").over(w)).otherwise(F.lit(1))
    # A filter, unlike an unused column, cannot be pruned away by the optimizer.
    check = F.when(F.col("_n") > 1, F.raise_error(F.lit("a key repeats within one batch"))).otherwise(F.lit(True))
    return staged.withColumn("_n", n).where(check).drop("_n")


def null_key_rows(staged: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Staged rows without a key (each one its own insert), copies removed."""
    return unique_lines(staged.where(F.col(spec.key).isNull()))


def one_line_per_batch(staged: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """What loads need of staged rows: each batch's last line of a key, and lines without one.

    Columns besides those of a staged row split the batches further.
    """
    own = {spec.key, *spec.attributes, "source_file", "line_no"}
    keyed = latest_per_key(staged, [c for c in staged.columns if c not in own], spec)
    return keyed.select(*staged.columns).unionByName(null_key_rows(staged, spec))


def load_batches(staged: DataFrame, spec: DimensionSpec = CUSTOMER) -> tuple[DataFrame, DataFrame]:
    """Split staging into keyed batch rows (one per batch and key) and NULL-key rows.

    Both carry ``batch_time`` (the file arrival time). Among several lines of a
    key in one batch the greatest ``(source_file, line_no)`` wins.
    """
    keyed = latest_per_key(staged, [BATCH_TIME], spec).withColumnRenamed(BATCH_TIME, "batch_time")
    unkeyed = null_key_rows(staged, spec).withColumnRenamed(BATCH_TIME, "batch_time")
    return keyed, unkeyed


def next_later(ts: str, partition: list[str]) -> Column:
    """Smallest strictly later non-NULL ``ts`` within ``partition``; NULL when
    there is none or when ``ts`` itself is NULL.

    A range frame over microseconds, so equal timestamps share one answer. It
    runs from the latest time down, so that Spark extends it row by row instead
    of computing it anew. NULL timestamps sort last and fall in no frame.
    """
    w = (
        Window.partitionBy(*partition)
        .orderBy(to_micros(F.col(ts)).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.when(F.col(ts).isNotNull(), F.min(ts).over(w))


def date_versions(
    rows: DataFrame, key: str, ts: str, spec: DimensionSpec = CUSTOMER, by: list[str] | None = None
) -> DataFrame:
    """Give every row ``start_time = ts``, ``end_time`` = the key's next strictly
    later ``ts`` (open end if none) and ``is_current`` = no later one.

    A NULL ``ts`` is never later than anything and starts a version at NULL
    that stays open. ``by`` adds columns that split the dating further (for
    instance one change set per commit time). One window pass, no split.
    """
    dated = rows.withColumn("_next", next_later(ts, [key, *(by or [])]))
    return dated.withColumns(
        {
            spec.start: F.col(ts),
            spec.end: F.coalesce(F.col("_next"), open_end()),
            spec.current: F.col("_next").isNull(),
        }
    ).drop("_next")
