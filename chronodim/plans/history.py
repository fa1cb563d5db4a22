"""Jobs that read the version history (and the pending change feed) and report on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.functions.timeutil import exact_seconds_between, floor_seconds_between, month_label, open_end
from chronodim.operators import history as hx
from chronodim.operators.temporal import current_rows, expired_rows, repaired_versions, state_at
from chronodim.session import new_work_dir
from chronodim.sources.tables import read_table, write_table
from chronodim.spec import CUSTOMER

AS_OF = dt.datetime(2023, 6, 30)
COMPARE_FROM = dt.datetime(2023, 1, 1)
COMPARE_TO = dt.datetime(2023, 11, 1)


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_versions")


def history_current_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history's current versions only, repeats kept."""
    return current_rows(_history(spark, base_dir))


def history_expired_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history's expired versions, repeats kept."""
    return expired_rows(_history(spark, base_dir))


def changed_customer_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """All that dimension, history and pending feed hold on the customers in the feed."""
    spec = CUSTOMER
    feed = read_table(spark, base_dir, "customer_changes")
    changed = feed.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
    places = {
        "dimension": (read_table(spark, base_dir, "dim_customer"), spec.updated),
        "history": (_history(spark, base_dir), spec.start),
        "feed": (feed, spec.updated),
    }
    own = {spec.end: "timestamp_ntz", spec.current: "boolean", spec.action: "string",
           spec.is_update: "boolean", spec.commit: "timestamp_ntz"}
    found = [
        rows.join(changed, spec.key, "left_semi").select(
            F.lit(place).alias("found_in"),
            spec.key,
            *spec.attributes,
            F.col(since).alias("valid_from"),
            *(F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in own.items()),
        )
        for place, (rows, since) in places.items()
    ]
    return found[0].unionByName(found[1]).unionByName(found[2])


def history_as_of(spark: SparkSession, base_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """The dimension as it stood at ``at``: every valid version with the key's latest start."""
    spec = CUSTOMER
    return state_at(_history(spark, base_dir), at, spec, keep_ties=True).select(
        spec.key, *spec.attributes, spec.start, spec.end
    )


def changes_between_dates(
    spark: SparkSession, base_dir: str, t1: dt.datetime = COMPARE_FROM, t2: dt.datetime = COMPARE_TO
) -> DataFrame:
    """Customers whose valid version differs between ``t1`` and ``t2``."""
    spec = CUSTOMER
    h = _history(spark, base_dir)
    a = state_at(h, t1, spec).select(spec.key, F.struct(*spec.attributes).alias("s1"))
    b = state_at(h, t2, spec).select(F.col(spec.key).alias("_k2"), F.struct(*spec.attributes).alias("s2"))
    j = a.join(b, a[spec.key] == b["_k2"], "full_outer")
    status = (
        F.when(F.col("s1").isNull(), F.lit("added"))
        .when(F.col("s2").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return j.where(~F.col("s1").eqNullSafe(F.col("s2"))).select(
        F.coalesce(F.col(spec.key), F.col("_k2")).alias(spec.key),
        status.alias("status"),
        F.col("s1.email").alias("email_t1"),
        F.col("s2.email").alias("email_t2"),
        F.col("s1.city").alias("city_t1"),
        F.col("s2.city").alias("city_t2"),
    )


def history_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys with several current versions, overlaps, open-but-not-current or bad intervals."""
    spec = CUSTOMER
    h = hx.keyed_distinct(_history(spark, base_dir), spec)
    per_key = h.groupBy(spec.key).agg(
        F.count_if(F.col(spec.current) == F.lit(True)).alias("current_versions"),
        F.count_if((F.col(spec.end) == open_end()) & ~F.coalesce(F.col(spec.current), F.lit(False))).alias(
            "open_not_current"
        ),
        F.count_if(
            F.col(spec.start).isNull() | F.col(spec.end).isNull() | (F.col(spec.end) <= F.col(spec.start))
        ).alias("bad_intervals"),
    )
    overlaps = hx.overlap_counts(h, spec).withColumnRenamed(spec.key, "_ok")
    j = per_key.join(overlaps, per_key[spec.key] == overlaps["_ok"], "left").select(
        spec.key,
        F.col("current_versions").cast("long").alias("current_versions"),
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("long").alias("overlaps"),
        F.col("open_not_current").cast("long").alias("open_not_current"),
        F.col("bad_intervals").cast("long").alias("bad_intervals"),
    )
    return j.where(
        (F.col("current_versions") > 1)
        | (F.col("overlaps") > 0)
        | (F.col("open_not_current") > 0)
        | (F.col("bad_intervals") > 0)
    )


def history_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of versions of one customer whose validity intervals overlap."""
    pairs = hx.overlap_pairs(_history(spark, base_dir))
    return pairs.withColumn(
        "overlap_seconds",
        floor_seconds_between(F.col("start_b"), F.least(F.col("end_a"), F.col("end_b"))),
    )


def history_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge consecutive versions of a customer that carry identical attributes."""
    return hx.compact(_history(spark, base_dir))


def attribute_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute changes between consecutive versions, per month and column."""
    spec = CUSTOMER
    pairs = hx.consecutive_pairs(_history(spark, base_dir), spec)
    flags = F.array(
        *[
            F.when(hx.attribute_differs(a), F.lit(a))
            for a in spec.attributes
        ]
    )
    exploded = pairs.select(
        month_label(F.col(spec.start)).alias("change_month"),
        F.explode(F.array_compact(flags)).alias("column_name"),
    )
    return exploded.groupBy("change_month", "column_name").agg(F.count("*").alias("changes"))


def customer_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive versions where city, state or country changed."""
    spec = CUSTOMER
    pairs = hx.consecutive_pairs(_history(spark, base_dir), spec)
    moved = hx.attribute_differs("city") | hx.attribute_differs("state") | hx.attribute_differs("country")
    return pairs.where(moved).select(
        spec.key,
        F.col(spec.start).alias("moved_at"),
        F.col("prev_city").alias("from_city"),
        F.col("city").alias("to_city"),
        F.col("prev_state").alias("from_state"),
        F.col("state").alias("to_state"),
        F.col("prev_country").alias("from_country"),
        F.col("country").alias("to_country"),
    )


def email_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every email change between consecutive customer versions."""
    spec = CUSTOMER
    pairs = hx.consecutive_pairs(_history(spark, base_dir), spec)
    return pairs.where(hx.attribute_differs("email")).select(
        spec.key,
        F.col(spec.start).alias("changed_at"),
        F.col("prev_email").alias("old_email"),
        F.col("email").alias("new_email"),
    )


def version_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers have each number of history versions."""
    spec = CUSTOMER
    per_key = hx.keyed_distinct(_history(spark, base_dir), spec).groupBy(spec.key).agg(
        F.count("*").alias("versions")
    )
    return per_key.groupBy("versions").agg(F.count("*").alias("customers"))


def approx_version_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of closed-version durations (rank error far below 1%)."""
    spec = CUSTOMER
    h = _history(spark, base_dir)
    closed = h.where(
        F.col(spec.start).isNotNull()
        & F.col(spec.end).isNotNull()
        & (F.col(spec.end) != open_end())
        & (F.col(spec.end) > F.col(spec.start))
    ).select(exact_seconds_between(F.col(spec.start), F.col(spec.end)).alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], 10_000)
    return closed.agg(F.count("*").alias("closed_versions"), q.alias("q")).select(
        "closed_versions",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def deleted_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every history version of customers deleted in the pending change feed."""
    spec = CUSTOMER
    feed = read_table(spark, base_dir, "customer_changes")
    deleted = feed.where(
        (F.col(spec.action) == "DELETE") & (F.col(spec.is_update) == F.lit(False)) & F.col(spec.key).isNotNull()
    ).select(spec.key)
    return _history(spark, base_dir).join(deleted, spec.key, "left_semi")


def history_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history repaired so that a customer never has two versions valid at once.

    The repaired history is written as a table, and rows that can never be valid go
    to a quarantine table beside it.
    """
    history = read_table(spark, base_dir, "customer_versions")
    folder = new_work_dir(spark, "history-repair")
    usable = F.col("customer_id").isNotNull() & (F.col("end_time") > F.col("start_time"))
    write_table(history.where(~F.coalesce(usable, F.lit(False))), f"{folder}/quarantine")
    write_table(repaired_versions(history), f"{folder}/customer_versions")
    return spark.read.parquet(f"{folder}/customer_versions")
