"""Fact loading and attribution of facts to dimension versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.functions.text import simple_lower, strip_white_space
from chronodim.functions.timeutil import floor_seconds_between, month_label
from chronodim.operators.temporal import DEFAULT_HOT_KEY_ROWS, as_of_join
from chronodim.spec import CUSTOMER, DimensionSpec

LATE_AFTER_SECONDS = 86_400


def unique_facts(facts: DataFrame) -> DataFrame:
    """One row per fact: redelivered facts are identical copies of one row, so a
    hash aggregation over all columns (combined map-side) removes them."""
    return facts.distinct()


def normalize_channel(col: Column) -> Column:
    """Trimmed, lower-cased channel; ``unknown`` when NULL or empty."""
    trimmed = simple_lower(strip_white_space(col))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit("unknown")).otherwise(trimmed)


def is_late(recorded: Column, happened: Column, seconds: int = LATE_AFTER_SECONDS) -> Column:
    return F.timestamp_diff("MICROSECOND", happened, recorded) > F.lit(seconds * 1_000_000)


def validated_facts(facts: DataFrame) -> DataFrame:
    """One row per purchase with the channel normalised and refunds and late arrivals flagged."""
    return unique_facts(facts).select(
        "purchase_id",
        "customer_id",
        "purchased_at",
        "recorded_at",
        "amount",
        normalize_channel(F.col("channel")).alias("channel"),
        (F.col("amount") < 0).alias("is_refund"),
        is_late(F.col("recorded_at"), F.col("purchased_at")).alias("late"),
    )


def late_by_month(facts: DataFrame) -> DataFrame:
    f = unique_facts(facts)
    return f.groupBy(month_label(F.col("purchased_at")).alias("purchase_month")).agg(
        F.count("*").alias("purchases"),
        F.count_if(is_late(F.col("recorded_at"), F.col("purchased_at"))).alias("late"),
        F.max(floor_seconds_between(F.col("purchased_at"), F.col("recorded_at"))).alias("max_delay_seconds"),
    )


def attribute_facts(
    facts: DataFrame,
    history: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    fact_key: str = "customer_id",
    fact_time: str = "purchased_at",
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Unique facts with struct ``version`` (NULL when unattributed)."""
    # Hot keys are found on the raw facts: copies only inflate counts a little,
    # and the count does not wait for the de-duplication shuffle.
    return as_of_join(
        unique_facts(facts), history, fact_key, fact_time, spec, hot_key_rows=hot_key_rows, hot_source=facts
    )


def revenue_by_version_attribute(attributed: DataFrame, attribute: str, extra_groups: list[Column] | None = None) -> DataFrame:
    """Count and sum of amount per value of a version attribute.

    Attributed facts group by the attribute exactly as stored (NULL is its own
    group); unattributed facts form one group with the attribute NULL and
    ``attributed`` false.
    """
    extra_groups = extra_groups or []
    attributed_flag = F.col("version").isNotNull()
    value = F.when(attributed_flag, F.col(f"version.{attribute}"))
    return attributed.groupBy(*extra_groups, value.alias(attribute), attributed_flag.alias("attributed")).agg(
        F.count("*").alias("purchases"),
        F.sum(F.col("amount").cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"),
    )
