"""Jobs about the customers themselves: profiles, growth by country, erasure on request."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronodim.functions.timeutil import open_end
from chronodim.operators.temporal import repaired_versions
from chronodim.plans.versioning import scd2_history_merge
from chronodim.session import new_work_dir
from chronodim.sources.tables import read_table, write_table
from chronodim.spec import CUSTOMER

# What tells who a customer is; places and times stay for reports.
PERSONAL = ("first_name", "last_name", "email", "street")


def customer_profile(spark: SparkSession, base_dir: str, ids: Collection[int] | None = None) -> DataFrame:
    """One line per customer: current contact data, length of history, purchases and revenue.

    Given ``ids``, only these customers are read.
    """
    key = CUSTOMER.key

    def rows(table: str) -> DataFrame:
        df = read_table(spark, base_dir, table)
        return df.where(F.col(key).isNotNull() if ids is None else F.col(key).isin(*ids))

    by_attributes = F.struct(*(F.col(a) for a in CUSTOMER.attributes))
    latest = rows("dim_customer").groupBy(key, CUSTOMER.updated).agg(F.min(by_attributes).alias("_row"))
    # A missing time is earliest, so it comes last from the latest on.
    latest_first = Window.partitionBy(key).orderBy(F.desc_nulls_last(CUSTOMER.updated))
    current = latest.withColumn("_n", F.row_number().over(latest_first)).where("_n = 1").select(
        key, "_row.email", "_row.city", "_row.country", F.col(CUSTOMER.updated).alias("last_change"), F.lit(True).alias("_held")
    )
    past = rows("customer_versions").distinct().groupBy(key).agg(
        F.count("*").alias("versions"), F.min(CUSTOMER.start).alias("first_seen")
    )
    bought = rows("purchase_facts").select("purchase_id", key, "amount", "purchased_at").distinct().groupBy(key).agg(
        F.count("*").alias("purchases"),
        F.sum(F.col("amount").cast("decimal(22,2)")).alias("revenue"),
        F.max("purchased_at").alias("last_purchase"),
    )
    none = F.lit(0)
    return current.join(past, key, "full_outer").join(bought, key, "full_outer").select(
        key,
        F.coalesce("_held", F.lit(False)).alias("in_dimension"),
        "email",
        "city",
        "country",
        "last_change",
        F.coalesce("versions", none).alias("versions"),
        "first_seen",
        F.coalesce("purchases", none).alias("purchases"),
        F.coalesce("revenue", none).cast("decimal(22,2)").alias("revenue"),
        "last_purchase",
    )


def _next_month(t: Column) -> Column:
    """The number, counted from year 0, of the first month that begins at ``t`` or later."""
    begins = t == F.trunc(t, "month").cast("timestamp_ntz")
    return F.year(t) * 12 + F.month(t) - 1 + F.when(begins, 0).otherwise(1)


def customer_growth_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who joined, moved in, moved out or were lost, per month and country.

    Only the country at the turn of each month counts. A stay covers the turns between a
    version's start and end; where two stays of a customer meet, they moved.
    """
    key = CUSTOMER.key
    in_time = Window.partitionBy(key).orderBy("_from")
    end = F.when(F.col(CUSTOMER.end) != open_end(), F.col(CUSTOMER.end))
    stays = (
        repaired_versions(read_table(spark, base_dir, "customer_versions"))
        .select(key, "country", _next_month(F.col(CUSTOMER.start)).alias("_from"), _next_month(end).alias("_to"))
        .where("_to IS NULL OR _to > _from")
    )
    place = F.struct("country", "_from", "_to")
    beside = stays.withColumns({"_last": F.lag(place).over(in_time), "_next": F.lead(place).over(in_time)})

    def event(kind: Column, month: str) -> Column:
        return F.struct(kind.alias("kind"), F.col(month).alias("month"))

    def moves(met: Column, other: str, alone: str, moved: str) -> Column:
        same = met & F.col(f"{other}.country").eqNullSafe(F.col("country"))
        return F.when(~F.coalesce(met, F.lit(False)), alone).when(~same, moved)

    came = moves(F.col("_last._to") == F.col("_from"), "_last", "joined", "moved_in")
    left = F.when(F.col("_to").isNotNull(), moves(F.col("_next._from") == F.col("_to"), "_next", "lost", "moved_out"))
    kinds = ("joined", "moved_in", "moved_out", "lost")
    counted = (
        beside.select("country", F.inline(F.array(event(came, "_from"), event(left, "_to"))))
        .where("kind IS NOT NULL")
        .groupBy("month", "country")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
    )
    so_far = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # The turn of a month ends the month before it.
    last = F.col("month") - 1
    label = F.format_string("%04d-%02d", F.floor(last / 12), last % 12 + 1)
    change = F.expr("joined + moved_in - moved_out - lost")
    return counted.withColumn("customers", F.sum(change).over(so_far)).select(
        label.alias("month"), "country", *kinds, "customers"
    )


def erase_deleted_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history after the pending changes, without personal data of deleted customers.

    Who was deleted in the feed and isn't in the dimension again is erased in both: the
    history and the stored feed are written anew.
    """
    key = CUSTOMER.key
    feed = read_table(spark, base_dir, "customer_changes")
    deleted = feed.where("change_action = 'DELETE' AND NOT change_is_update").select(key).distinct()
    erased = deleted.join(read_table(spark, base_dir, "dim_customer"), key, "left_anti").select(
        F.col(key).alias("_erased")
    )
    folder = new_work_dir(spark, "erased")
    for name, rows in (("customer_versions", scd2_history_merge(spark, base_dir)), ("customer_changes", feed)):
        marked = rows.join(erased, F.col(key) == F.col("_erased"), "left")
        kept = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in PERSONAL}
        write_table(marked.withColumns(kept).select(rows.columns), f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/customer_versions")
