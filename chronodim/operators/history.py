"""Analysis of a version history: consecutive-version diffs, overlaps, compaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronodim.functions.timeutil import to_micros
from chronodim.operators.temporal import time_slice, from_micros
from chronodim.spec import CUSTOMER, DimensionSpec


def keyed_distinct(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """History rows equal in all columns counted once, NULL keys left out."""
    return history.where(F.col(spec.key).isNotNull()).distinct()


def sequence_order(spec: DimensionSpec = CUSTOMER) -> list[Column]:
    """Order of a key's versions: start, end, then attributes, NULLs first."""
    cols = [spec.start, spec.end, *spec.attributes, spec.current]
    return [F.col(c).asc_nulls_first() for c in cols]


# Versions per key above which a key's sequence is cut into time slices.
DEFAULT_HOT_KEY_ROWS = 1_000_000


def with_previous(
    history: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    columns: list[str] | None = None,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    keep_slices: bool = False,
) -> DataFrame:
    """Each version with ``prev_<col>`` from the version before it in key order,
    and ``_has_prev`` telling whether there is one.

    The lag runs per key, except that a key with at least ``hot_key_rows``
    versions is cut into slices of its start times with about that many
    versions each: the lag then runs per slice, and the first version of a
    slice takes the last version of the previous slice (one aggregate row per
    slice). Slices follow start order, so the result equals one lag per key.
    The lists joined here hold at most one row per slice, fewer than
    ``2 * rows / hot_key_rows``. With ``keep_slices`` the slice columns
    (``_slice``, and ``_hk`` set for hot keys) stay for further sliced passes.
    """
    columns = columns or list(spec.attributes)
    k, start = spec.key, spec.start
    order_cols = [spec.start, spec.end, *spec.attributes, spec.current]
    hot = (
        history.groupBy(F.col(k).alias("_hk"))
        .agg(F.count("*").alias("_n"), F.min(start).alias("_lo"), F.max(start).alias("_hi"))
        .where(F.col("_n") >= hot_key_rows)
        .select("_hk", "_lo", "_hi", F.ceil(F.col("_n") / F.lit(hot_key_rows)).cast("long").alias("_slices"))
    )
    h = history.join(hot, history[k] == hot["_hk"], "left")
    piece = (
        F.when(F.col("_hk").isNull(), F.lit(0).cast("long"))
        .when(F.col(start).isNull(), F.lit(-1).cast("long"))
        .otherwise(time_slice(F.col(start)))
    )
    h = h.withColumn("_slice", piece)
    w = Window.partitionBy(k, "_slice").orderBy(*sequence_order(spec))
    h = h.withColumn("_rn", F.row_number().over(w))
    for c in columns:
        h = h.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = (
        h.where(F.col("_hk").isNotNull())
        .groupBy(k, "_slice")
        .agg(F.max_by(F.struct(*columns), F.struct(*order_cols)).alias("_last"))
    )
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(k).orderBy("_slice"))).select(
        F.col(k).alias("_ck"), F.col("_slice").alias("_cs"), "_carry"
    )
    h = h.join(carry, (h[k] == carry["_ck"]) & (h["_slice"] == carry["_cs"]), "left")
    first_of_slice = (F.col("_rn") == 1) & F.col("_carry").isNotNull()
    for c in columns:
        h = h.withColumn(f"prev_{c}", F.when(first_of_slice, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    h = h.withColumn("_has_prev", (F.col("_rn") > 1) | F.col("_carry").isNotNull())
    h = h.drop("_lo", "_hi", "_slices", "_rn", "_ck", "_cs", "_carry")
    return h if keep_slices else h.drop("_hk", "_slice")


def consecutive_pairs(
    history: DataFrame, spec: DimensionSpec = CUSTOMER, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Pairs of consecutive versions (the later one with ``prev_`` columns), first versions dropped."""
    pairs = with_previous(keyed_distinct(history, spec), spec, hot_key_rows=hot_key_rows)
    return pairs.where(F.col("_has_prev")).drop("_has_prev")


def attribute_differs(col: str) -> Column:
    return ~F.col(col).eqNullSafe(F.col(f"prev_{col}"))


def compact(history: DataFrame, spec: DimensionSpec = CUSTOMER, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Merge maximal runs of consecutive versions with identical attributes.

    A run starts at a version without predecessor or whose attributes differ
    from it; each version belongs to the latest run start at or before it.
    Both steps run per time slice for hot keys (see :func:`with_previous`),
    the run start carried over from earlier slices, so no key's versions
    need to meet in one task.
    """
    k, attrs = spec.key, list(spec.attributes)
    order = F.struct(*[F.col(c) for c in (spec.start, spec.end, *attrs, spec.current)])
    p = with_previous(keyed_distinct(history, spec), spec, attrs, hot_key_rows, keep_slices=True)
    differs = reduce(lambda a, b: a | b, [attribute_differs(a) for a in attrs])
    p = p.withColumn("_order", order).withColumn("_new", ~F.col("_has_prev") | differs)
    running = (
        Window.partitionBy(k, "_slice")
        .orderBy(*sequence_order(spec))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    p = p.withColumn("_run_local", F.last(F.when(F.col("_new"), F.col("_order")), ignorenulls=True).over(running))
    starts = (
        p.where(F.col("_hk").isNotNull())
        .groupBy(k, "_slice")
        .agg(F.max(F.when(F.col("_new"), F.col("_order"))).alias("_slice_run"))
    )
    before = Window.partitionBy(k).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = starts.withColumn("_carry_run", F.last("_slice_run", ignorenulls=True).over(before)).select(
        F.col(k).alias("_ck"), F.col("_slice").alias("_cs"), "_carry_run"
    )
    # One row per hot slice, fewer than 2 * rows / hot_key_rows: bounded.
    p = p.join(carry, (p[k] == carry["_ck"]) & (p["_slice"] == carry["_cs"]), "left")
    p = p.withColumn("_run", F.coalesce(F.col("_run_local"), F.col("_carry_run")))
    last = F.max_by(F.struct(F.col(spec.end), F.col(spec.current)), F.col("_order"))
    return (
        p.groupBy(k, "_run")
        .agg(*[F.first(a).alias(a) for a in attrs], last.alias("_last"))
        .select(
            k,
            *attrs,
            F.col(f"_run.{spec.start}").alias(spec.start),
            F.col(f"_last.{spec.end}").alias(spec.end),
            F.col(f"_last.{spec.current}").alias(spec.current),
        )
    )


def bounded(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Versions with both bounds set and a non-empty interval."""
    return history.where(
        F.col(spec.start).isNotNull() & F.col(spec.end).isNotNull() & (F.col(spec.end) > F.col(spec.start))
    )


def overlap_counts(history: DataFrame, spec: DimensionSpec = CUSTOMER, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Per key, the number of unordered pairs of versions sharing an instant.

    Counted without forming pairs: a running sum over start (+1) and end (-1)
    events gives, at each start, how many earlier-started versions are still
    open. Ends sort before starts at the same instant (half-open intervals).
    For a key with at least ``hot_key_rows`` versions the running sum runs per
    time slice of the events, plus the events of all earlier slices (one
    aggregate row per slice), so the key's events need not meet in one task.
    """
    k = spec.key
    rows = bounded(history, spec)
    starts = rows.select(k, F.col(spec.start).alias("_t"), F.lit(1).alias("_kind"), F.lit(1).alias("_delta"))
    ends = rows.select(k, F.col(spec.end).alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_delta"))
    events = starts.unionByName(ends)
    hot = (
        rows.groupBy(F.col(k).alias("_hk"))
        .agg(F.count("*").alias("_n"), F.min(spec.start).alias("_lo"), F.max(spec.start).alias("_hi"))
        .where(F.col("_n") >= hot_key_rows)
        .select("_hk", "_lo", "_hi", F.ceil(F.col("_n") / F.lit(hot_key_rows)).cast("long").alias("_slices"))
    )
    # Slices span the key's starts; later ends (up to the open end) land in
    # further slices, which keeps the slice order equal to time order.
    # At most one row per hot_key_rows versions.
    events = events.join(hot, events[k] == hot["_hk"], "left").withColumn(
        "_slice", F.when(F.col("_hk").isNull(), F.lit(0).cast("long")).otherwise(time_slice(F.col("_t")))
    )
    w = (
        Window.partitionBy(k, "_slice")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = events.withColumn("_open_local", F.sum("_delta").over(w))
    totals = events.where(F.col("_hk").isNotNull()).groupBy(k, "_slice").agg(F.sum("_delta").alias("_total"))
    before = Window.partitionBy(k).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", F.sum("_total").over(before)).select(
        F.col(k).alias("_ck"), F.col("_slice").alias("_cs"), "_carry"
    )
    events = events.join(carry, (events[k] == carry["_ck"]) & (events["_slice"] == carry["_cs"]), "left")
    open_now = F.col("_open_local") + F.coalesce(F.col("_carry"), F.lit(0))
    # At a start event the running sum includes the version itself.
    return (
        events.where(F.col("_kind") == 1)
        .groupBy(k)
        .agg(F.sum(open_now - 1).cast("long").alias("overlaps"))
    )


_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("k", T.LongType()),
        T.StructField("start_a", T.LongType()),
        T.StructField("end_a", T.LongType()),
        T.StructField("start_b", T.LongType()),
        T.StructField("end_b", T.LongType()),
    ]
)


def _overlap_sweep(batches):
    """Per key (rows sorted by key, start): emit each pair a, b with
    a.start < b.start < a.end. Output-sensitive: only open versions are kept."""
    import heapq

    import pandas as pd

    out: list[tuple] = []
    key = None
    open_heap: list[tuple[int, int]] = []  # (end, start)
    for pdf in batches:
        for k, s, e in zip(pdf["k"].tolist(), pdf["s"].tolist(), pdf["e"].tolist()):
            if k != key:
                key, open_heap = k, []
            while open_heap and open_heap[0][0] <= s:
                heapq.heappop(open_heap)
            for a_end, a_start in open_heap:
                if a_start < s:
                    out.append((k, a_start, a_end, s, e))
            heapq.heappush(open_heap, (e, s))
        if len(out) >= 50_000:
            yield pd.DataFrame(out, columns=["k", "start_a", "end_a", "start_b", "end_b"])
            out = []
    yield pd.DataFrame(out, columns=["k", "start_a", "end_a", "start_b", "end_b"])


def overlap_pairs(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Pairs of distinct versions of one key with ``a.start < b.start < a.end``."""
    rows = keyed_distinct(history, spec).where(
        F.col(spec.start).isNotNull() & F.col(spec.end).isNotNull()
    )
    sweep_in = (
        rows.select(
            F.col(spec.key).cast("long").alias("k"),
            to_micros(F.col(spec.start)).alias("s"),
            to_micros(F.col(spec.end)).alias("e"),
        )
        .repartition("k")
        .sortWithinPartitions("k", "s", "e")
    )
    pairs = sweep_in.mapInPandas(_overlap_sweep, _PAIR_SCHEMA)
    return pairs.select(
        F.col("k").alias(spec.key),
        from_micros(F.col("start_a")).alias("start_a"),
        from_micros(F.col("end_a")).alias("end_a"),
        from_micros(F.col("start_b")).alias("start_b"),
        from_micros(F.col("end_b")).alias("end_b"),
    )
