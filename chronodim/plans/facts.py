"""Jobs over purchase facts: validated load, lateness and point-in-time attribution.

Every job reads its tables from ``base_dir`` (``<base_dir>/<table>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronodim.functions.timeutil import month_label
from chronodim.operators import facts as fx
from chronodim.operators import versioning as vs
from chronodim.operators.temporal import as_of_join, current_rows, merged_versions, version_order
from chronodim.plans.versioning import RUN_TIME
from chronodim.session import cut_lineage, new_work_dir
from chronodim.sources.tables import read_table, write_table
from chronodim.spec import CUSTOMER


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "purchase_facts"), read_table(spark, base_dir, "customer_versions")


def point_in_time_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by the city each customer lived in when they purchased."""
    facts, history = _inputs(spark, base_dir)
    attributed = fx.attribute_facts(facts, history)
    return fx.revenue_by_version_attribute(attributed, "city").select(
        "city", "attributed", "purchases", "revenue"
    )


def monthly_revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue by the state each customer lived in at purchase time."""
    facts, history = _inputs(spark, base_dir)
    attributed = fx.attribute_facts(facts, history)
    return fx.revenue_by_version_attribute(
        attributed, "state", [month_label(F.col("purchased_at")).alias("purchase_month")]
    ).select("purchase_month", "state", "attributed", "purchases", "revenue")


def revenue_per_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and revenue earned during each customer version's validity."""
    facts, history = _inputs(spark, base_dir)
    attributed = fx.attribute_facts(facts, history).where(F.col("version").isNotNull())
    return attributed.groupBy(
        F.col("version.customer_id").alias("customer_id"), F.col("version.start_time").alias("start_time")
    ).agg(
        F.count("*").alias("purchases"),
        F.sum(F.col("amount").cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
    )


def current_version_per_key(history: DataFrame) -> DataFrame:
    """Each key's current version: flagged current, latest start, then attributes ascending."""
    cur = current_rows(history).where(F.col(CUSTOMER.key).isNotNull())
    w = Window.partitionBy(CUSTOMER.key).orderBy(*version_order(CUSTOMER))
    return cur.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def attribution_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country at purchase time against the customer's current country, summed by pair."""
    facts, history = _inputs(spark, base_dir)
    attributed = fx.attribute_facts(facts, history).where(F.col("version").isNotNull())
    now = current_version_per_key(history).select(
        F.col(CUSTOMER.key).alias("_ck"), F.col("country").alias("country_now")
    )
    joined = attributed.join(now, attributed["customer_id"] == now["_ck"], "left")
    then = F.col("version.country")
    return joined.groupBy(then.alias("country_then"), F.col("country_now")).agg(
        F.count("*").alias("purchases"),
        F.sum(F.col("amount").cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"),
    ).select(
        "country_then",
        "country_now",
        (~F.col("country_then").eqNullSafe(F.col("country_now"))).alias("changed"),
        "purchases",
        "revenue",
    )


def facts_without_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases of known-keyed customers that no version covers, with the reason."""
    facts, history = _inputs(spark, base_dir)
    attributed = fx.attribute_facts(facts, history)
    orphans = attributed.where(F.col("customer_id").isNotNull() & F.col("version").isNull())
    first = history.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("_ck")).agg(
        F.min("start_time").alias("_first")
    )
    j = orphans.join(first, orphans["customer_id"] == first["_ck"], "left")
    reason = (
        F.when(F.col("_ck").isNull(), F.lit("unknown_customer"))
        .when(F.col("purchased_at") < F.col("_first"), F.lit("before_first_version"))
        .otherwise(F.lit("gap"))
    )
    return j.select("purchase_id", "customer_id", "purchased_at", reason.alias("reason"))


def facts_on_version_boundary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases made exactly when a version of their customer starts or ends."""
    facts, history = _inputs(spark, base_dir)
    f = fx.unique_facts(facts).where(F.col("customer_id").isNotNull())
    keyed = history.where(F.col("customer_id").isNotNull())
    bounds = (
        keyed.select("customer_id", F.col("start_time").alias("_b"), F.lit(1).alias("_is_start"), F.lit(0).alias("_is_end"))
        .unionByName(keyed.select("customer_id", F.col("end_time").alias("_b"), F.lit(0).alias("_is_start"), F.lit(1).alias("_is_end")))
        .where(F.col("_b").isNotNull())
        .groupBy(F.col("customer_id").alias("_ck"), "_b")
        .agg(F.max("_is_start").alias("_s"), F.max("_is_end").alias("_e"))
    )
    j = f.join(bounds, (f["customer_id"] == bounds["_ck"]) & (f["purchased_at"] == bounds["_b"]), "inner")
    boundary = (
        F.when((F.col("_s") == 1) & (F.col("_e") == 1), F.lit("both"))
        .when(F.col("_s") == 1, F.lit("start"))
        .otherwise(F.lit("end"))
    )
    return j.select("purchase_id", "customer_id", "purchased_at", boundary.alias("boundary"))


def purchase_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated fact load: one row per purchase, channel normalised, refunds and late arrivals flagged."""
    return fx.validated_facts(read_table(spark, base_dir, "purchase_facts"))


def late_fact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase month, late arrivals and the longest delay."""
    return fx.late_by_month(read_table(spark, base_dir, "purchase_facts"))


def purchase_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases whose place changes once the pending changes reach the history.

    Only customers in the pending feed can change, so only their purchases and
    versions are looked at.
    """
    facts, history = _inputs(spark, base_dir)
    feed = read_table(spark, base_dir, "customer_changes")
    key, place = "customer_id", ["city", "state", "country"]
    touched = feed.where(F.col(key).isNotNull()).select(key).distinct()
    bought = facts.join(touched, key, "left_semi").select("purchase_id", key, "purchased_at", "amount")
    before = history.join(touched, key, "left_semi")
    after = cut_lineage(vs.merge_change_set(before, vs.scd2_change_set(feed.where(F.col(key).isNotNull()), before, RUN_TIME)))
    attributed = fx.unique_facts(bought)
    for name, versions in (("before", before), ("after", after)):
        attributed = as_of_join(
            attributed, versions, key, "purchased_at", version_columns=[key, *place], version_alias=name, hot_source=bought
        )
    return attributed.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *bought.columns,
        F.col("before").isNotNull().alias("attributed_before"),
        F.col("after").isNotNull().alias("attributed_after"),
        *(F.col(f"{name}.{c}").alias(f"{c}_{name}") for c in place for name in ("before", "after")),
    )


def sales_star_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales star schema: purchases keyed to the customer version valid when they were made.

    The version dimension is written first, with one row per version and key 0 for
    purchases without any. Its keys are numbers given at that write, not hashes, so they never
    collide. The fact table holds the keys only. The result is both tables joined.
    """
    facts, history = _inputs(spark, base_dir)
    folder = new_work_dir(spark, "sales-star")
    numbered = merged_versions(history).withColumn("version_key", F.monotonically_increasing_id() + 1)
    unknown = spark.range(1).select(F.lit(0).cast("long").alias("version_key"))
    write_table(numbered.unionByName(unknown, allowMissingColumns=True), f"{folder}/dim_customer_version")
    versions = spark.read.parquet(f"{folder}/dim_customer_version")

    bought = facts.select("purchase_id", "customer_id", "purchased_at", "amount")
    attributed = as_of_join(
        fx.unique_facts(bought), versions, "customer_id", "purchased_at",
        version_columns=["customer_id", "version_key"], hot_source=bought,
    )
    key = F.coalesce("version.version_key", F.lit(0)).alias("version_key")
    write_table(attributed.select(*bought.columns, key), f"{folder}/fact_purchase")
    sales = spark.read.parquet(f"{folder}/fact_purchase")
    if not sales.join(versions, "version_key", "left_anti").isEmpty():
        raise ValueError("purchases refer to versions that the dimension lacks")
    described = versions.select("version_key", F.col("start_time").alias("version_start"), *CUSTOMER.attributes)
    return sales.join(described, "version_key").select(
        *bought.columns, "version_key", "version_start", *CUSTOMER.attributes
    )


__all__ = [
    "point_in_time_revenue",
    "monthly_revenue_by_state",
    "revenue_per_version",
    "attribution_drift",
    "facts_without_version",
    "facts_on_version_boundary",
    "purchase_fact_load",
    "late_fact_report",
    "purchase_restatement",
    "sales_star_load",
]
