"""Jobs that version the dimension: change feeds, Type 2 and Type 4 histories.

The pending change feed is applied at run time ``RUN_TIME``; staged batches
are applied at their arrival times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.operators import changes as ch
from chronodim.operators import facts as fx
from chronodim.operators import scd
from chronodim.operators import versioning as vs
from chronodim.operators.temporal import current_rows
from chronodim.session import cut_lineage, new_work_dir
from chronodim.sources.tables import read_table
from chronodim.spec import CUSTOMER
from chronodim.streaming.store import BatchStore

RUN_TIME = dt.datetime(2024, 1, 1)


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_changes")


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_versions")


def updated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct keys updated in the pending feed, with their number of old images."""
    spec = CUSTOMER
    rows = ch.changes_of(ch.unique_changes(_feed(spark, base_dir)), "before_image", spec)
    return rows.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.count("*").alias("before_images"))


def change_feed_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pending feed summarised by kind of change."""
    return ch.summarize_kinds(_feed(spark, base_dir))


def scd2_insert_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain inserts of the feed as dated Type 2 versions."""
    return vs.scd2_insert_versions(_feed(spark, base_dir))


def scd2_update_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed updates as new open versions plus rows closing the replaced versions."""
    return vs.scd2_update_versions(_feed(spark, base_dir), _history(spark, base_dir), RUN_TIME)


def scd2_delete_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows closing, at run time, the current versions of deleted customers."""
    return vs.delete_versions(_feed(spark, base_dir), _history(spark, base_dir), RUN_TIME)


def scd2_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full Type 2 change set of the pending feed."""
    return vs.scd2_change_set(_feed(spark, base_dir), _history(spark, base_dir), RUN_TIME)


def scd2_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history after applying the pending feed as Type 2 changes."""
    h = _history(spark, base_dir)
    return vs.merge_change_set(h, vs.scd2_change_set(_feed(spark, base_dir), h, RUN_TIME))


def history_partition_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Type 2 refresh of a history stored as an open and a closed part.

    A refresh writes the open part anew and adds newly closed versions to the closed
    part as further files, so its cost follows the current versions, not the history.
    """
    store = BatchStore(spark, new_work_dir(spark, "history-parts"))
    before = vs.with_part(_history(spark, base_dir))
    for part in ("open", "closed"):
        store.write(part, 0, before.where(F.col("part") == part))
    stored = (store.read(part, 0).drop("part") for part in ("open", "closed"))
    refreshed = cut_lineage(vs.refresh_open_part(*stored, _feed(spark, base_dir), RUN_TIME))
    for part in ("closed", "open"):
        store.write(part, 1, refreshed.where(F.col("part") == part))
    return store.read_all("closed").unionByName(store.read("open", 1))


def scd4_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Type 4 change set of the pending feed."""
    return vs.scd4_change_set(_feed(spark, base_dir), _history(spark, base_dir), RUN_TIME)


def scd4_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The separate Type 4 history after applying the pending feed."""
    h = _history(spark, base_dir)
    return vs.merge_change_set(h, vs.scd4_change_set(_feed(spark, base_dir), h, RUN_TIME))


def snapshot_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net row changes between the dimension before and after the scheduled Type 1 load."""
    before = read_table(spark, base_dir, "dim_customer")
    after = cut_lineage(scd.type1_load(before, read_table(spark, base_dir, "staged_customers"), CUSTOMER, "blank"))
    return ch.capture_changes(before, after)


def history_dimension_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose current versions after the Type 2 refresh disagree with the dimension."""
    k, values = CUSTOMER.key, [CUSTOMER.key, *CUSTOMER.attributes]
    dim = read_table(spark, base_dir, "dim_customer").select(*values, F.lit(1).alias("_d"), F.lit(0).alias("_h"))
    current = current_rows(scd2_history_merge(spark, base_dir)).select(*values, F.lit(0).alias("_d"), F.lit(1).alias("_h"))
    by_value = dim.unionByName(current).where(F.col(k).isNotNull()).groupBy(*values).agg(
        F.sum("_d").alias("_d"), F.sum("_h").alias("_h")
    )
    by_key = by_value.groupBy(k).agg(
        F.sum("_d").alias("dim_rows"),
        F.sum("_h").alias("current_versions"),
        F.max((F.col("_d") > 0) & (F.col("_h") > 0)).alias("_agree"),
    )
    status = (
        F.when(F.col("current_versions") == 0, "missing_in_history")
        .when(F.col("dim_rows") == 0, "missing_in_dimension")
        .when(~F.col("_agree"), "different")
    )
    return by_key.select(k, status.alias("status"), "dim_rows", "current_versions").where(F.col("status").isNotNull())


def type2_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending feed first, then every staged batch versioned through the Type 1 load."""
    dim = read_table(spark, base_dir, "dim_customer")
    staged = read_table(spark, base_dir, "staged_customers")
    events = vs.type1_change_events(dim, staged, CUSTOMER, "blank")
    return vs.version_events(cut_lineage(scd2_history_merge(spark, base_dir)), events)


def type4_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending feed first, then every batch restamps its keys and versions them."""
    staged = read_table(spark, base_dir, "staged_customers")
    return vs.version_events(scd4_history_merge(spark, base_dir), vs.touch_events(staged))


def attribution_after_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by city at purchase time against the fully refreshed history."""
    facts = read_table(spark, base_dir, "purchase_facts")
    # The refreshed history is read several times by the lookup; materialise it
    # once in the shared checkpoint folder, as a written history table would be.
    history = cut_lineage(type2_end_to_end(spark, base_dir))
    attributed = fx.attribute_facts(facts, history)
    return fx.revenue_by_version_attribute(attributed, "city").select("city", "attributed", "purchases", "revenue")
