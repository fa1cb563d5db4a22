"""Point-in-time lookups against a version history.

A fact at time ``t`` belongs to the version of its key with
``start <= t < end`` and the latest start; ties on the start go to the first
version by the attributes ascending, NULLs first. ``is_current`` is ignored.

Histories may be dirty: versions of one key can overlap, and an old version
can outlive a newer one and become the answer again once the newer one ends.
Joining every fact to every version of its key would emit all pairs within a
key, which explodes for a hot key such as a shared guest account. Instead
:func:`as_of_join` sorts facts and versions of a key together by time and goes
through them once, holding for each fact the few versions that may be open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.functions.timeutil import open_end, to_micros, ts_literal
from chronodim.spec import CUSTOMER, DimensionSpec

_EPOCH = "1970-01-01 00:00:00"

# Facts and versions per key above which a key is cut into time slices (also the slice size).
DEFAULT_HOT_KEY_ROWS = 200_000
_MAX_HOT_KEYS = 10_000


def from_micros(col: Column) -> Column:
    return F.timestamp_add("MICROSECOND", col, ts_literal(_EPOCH))


def valid_versions(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Versions that can be valid at some instant: key and both bounds set, end after start."""
    k, s, e = spec.key, spec.start, spec.end
    return history.where(
        F.col(k).isNotNull() & F.col(s).isNotNull() & F.col(e).isNotNull() & (F.col(e) > F.col(s))
    )


def version_order(spec: DimensionSpec = CUSTOMER) -> list[Column]:
    """Preference among versions valid at one instant: latest start, then attributes ascending."""
    return [F.col(spec.start).desc()] + [F.col(a).asc_nulls_first() for a in spec.attributes]


def time_slice(t: Column) -> Column:
    """Slice of time ``t`` within a hot key's ``[_lo, _hi]`` cut into ``_slices``
    equal spans. Monotone in ``t``, so a segment's slices are those of its bounds."""
    span = (to_micros(F.col("_hi")) - to_micros(F.col("_lo")) + F.lit(1)).cast("double")
    offset = (to_micros(t) - to_micros(F.col("_lo"))).cast("double")
    return F.floor(offset / span * F.col("_slices")).cast("long")


def _hot_keys(times: DataFrame, hot_key_rows: int) -> DataFrame:
    """Keys with at least ``hot_key_rows`` rows in ``times`` (_k, _t), each with its span and slices.

    At most the ``_MAX_HOT_KEYS`` largest: any other key holds a smaller share of all rows
    than one in that number, so it fits a task.
    """
    return (
        times.where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
        .groupBy(F.col("_k").alias("_hk"))
        .agg(F.count("*").alias("_n"), F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
        .where(F.col("_n") >= hot_key_rows)
        .orderBy(F.desc("_n"))
        .limit(_MAX_HOT_KEYS)
        .select("_hk", "_lo", "_hi", F.ceil(F.col("_n") / F.lit(hot_key_rows)).cast("long").alias("_slices"))
    )


def _open_version(order: list[Column], candidate: Column, end: Column) -> Column:
    """For each row in ``order``, the last version begun before it that is still open.

    Versions are dealt into two chains whose ends never go back, so in each chain only the
    last one begun can be open: in the first those that outlive all before them, in the
    second those that outlive all others left. What outlives neither, a version inside
    one that lies inside another, goes to a list. It is mostly empty, and always searched.
    """
    sweep = Window.partitionBy("_k", "_slice").orderBy(*order)
    before = sweep.rowsBetween(Window.unboundedPreceding, -1)
    so_far = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    left, found = end.isNotNull(), []
    for _ in range(2):
        outlives = left & F.coalesce(end >= F.max(F.when(left, end)).over(before), F.lit(True))
        found.append(F.last(F.when(outlives, candidate), ignorenulls=True).over(so_far))
        left = left & ~outlives
    inside = F.collect_list(F.when(left, candidate)).over(so_far)
    still_open = F.filter(F.concat(F.array(*found), inside), lambda v: v["until"] > F.col("_t"))
    return F.array_max(still_open)


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    fact_key: str,
    fact_time: str,
    spec: DimensionSpec = CUSTOMER,
    version_columns: list[str] | None = None,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    version_alias: str = "version",
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Attach to every fact the version valid at its time, as struct ``version``.

    ``version`` is NULL when the key or time is NULL or no version was valid
    then. The facts keep all of their columns and rows.

    Facts and versions are shuffled once, by key. A key with at least ``hot_key_rows`` of
    both is cut into time slices of about that many, so it spreads over many tasks; a version
    is handed to every slice it is open in. Facts without key or time match nothing and are
    dealt out evenly. ``hot_source`` names rows to find hot keys in, by default the facts.
    """
    version_columns = version_columns or spec.history_columns
    versions = valid_versions(history, spec)
    key_type = history.schema[spec.key].dataType
    counted = facts if hot_source is None else hot_source
    hot = F.broadcast(
        _hot_keys(
            counted.select(F.col(fact_key).cast(key_type).alias("_k"), F.col(fact_time).alias("_t")).unionByName(
                versions.select(F.col(spec.key).alias("_k"), F.col(spec.start).alias("_t"))
            ),
            hot_key_rows,
        )
    )
    carried = list(dict.fromkeys([*spec.attributes, spec.end, *version_columns]))
    matchable = F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()
    probes = facts.select(
        F.when(matchable, F.col(fact_key).cast(key_type)).alias("_k"),
        F.col(fact_time).alias("_t"),
        F.struct(*(F.col(c) for c in facts.columns)).alias("_fact"),
    )
    begun = versions.select(
        F.col(spec.key).alias("_k"),
        F.col(spec.start).alias("_t"),
        F.struct(*(F.col(c) for c in carried)).alias("_version"),
    )
    last_moment = F.least(F.col(f"_version.{spec.end}") - F.expr("INTERVAL 1 MICROSECOND"), F.col("_hi"))
    slices = (
        F.when(F.col("_k").isNull(), F.array(F.pmod(F.xxhash64("_fact"), F.lit(1024))))
        .when(F.col("_hk").isNull(), F.array(F.lit(0).cast("long")))
        .when(F.col("_version").isNull(), F.array(time_slice(F.col("_t"))))
        .otherwise(F.sequence(time_slice(F.col("_t")), time_slice(last_moment)))
    )
    together = probes.unionByName(begun, allowMissingColumns=True)
    dealt = together.join(hot, F.col("_k") == F.col("_hk"), "left").select(
        *together.columns, F.explode(slices).alias("_slice")
    )

    # At one moment versions come before facts, and the preferred one last of them.
    order = [
        F.col("_t"),
        F.col("_fact").isNotNull(),
        *(F.col(f"_version.{a}").desc_nulls_last() for a in spec.attributes),
        *(F.col(f"_version.{c}") for c in carried[len(spec.attributes) :]),
    ]
    rows = dealt.withColumn(
        "_place", F.row_number().over(Window.partitionBy("_k", "_slice").orderBy(*order))
    )
    end = F.col(f"_version.{spec.end}")
    candidate = F.struct("_place", end.alias("until"), F.struct(*(F.col(f"_version.{c}") for c in version_columns)).alias("version"))
    return (
        rows.withColumn("_open", _open_version([F.col("_place")], candidate, end))
        .where(F.col("_fact").isNotNull())
        .select("_fact.*", F.col("_open.version").alias(version_alias))
    )


def versions_valid_at(history: DataFrame, at: dt.datetime | Column, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Rows with ``start <= at < end`` (NULL bounds never valid), non-NULL key."""
    t = ts_literal(at) if isinstance(at, (dt.datetime, str)) else at
    return history.where(
        F.col(spec.key).isNotNull() & (F.col(spec.start) <= t) & (t < F.col(spec.end))
    )


def state_at(history: DataFrame, at, spec: DimensionSpec = CUSTOMER, keep_ties: bool = False) -> DataFrame:
    """The version of each key valid at ``at``.

    With ``keep_ties`` every valid version with the latest start is kept;
    otherwise the first by the attributes ascending wins.
    """
    valid = versions_valid_at(history, at, spec)
    if keep_ties:
        w = Window.partitionBy(spec.key)
        return (
            valid.withColumn("_latest", F.max(spec.start).over(w))
            .where(F.col(spec.start) == F.col("_latest"))
            .drop("_latest")
        )
    w = Window.partitionBy(spec.key).orderBy(*version_order(spec))
    return valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_rows(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Versions flagged current (``is_current`` true); NULL or false are left out."""
    return history.where(F.col(spec.current) == F.lit(True))


def expired_rows(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    return history.where(F.col(spec.current) == F.lit(False))


def merged_versions(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One row per key, start and attributes, lasting until the latest end stored for them.

    Point-in-time lookups give the same answers as on ``history``.
    """
    return history.groupBy(spec.key, *spec.attributes, spec.start).agg(F.max(spec.end).alias(spec.end))


def repaired_versions(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``history`` without overlaps: each row lasts as long as lookups find its version.

    A version interrupted by a later, shorter one resumes after it as a row of its own.
    Rows that are never valid are left out. A row is current if it has no end.

    The version that lookups find can only change where one starts or ends, so these
    moments are looked up like facts.
    """
    versions = merged_versions(valid_versions(history, spec), spec)
    moments = versions.select(spec.key, F.explode(F.array(spec.start, spec.end)).alias("_at")).distinct()
    ends = versions.select(spec.key, F.col(spec.end).alias("_at"))
    found = as_of_join(
        moments, versions, spec.key, "_at", spec, [*spec.attributes, spec.start], version_alias="_valid", hot_source=ends
    )
    in_time = Window.partitionBy(spec.key).orderBy("_at")
    changes = found.withColumn("_before", F.lag("_valid").over(in_time)).where(~F.col("_valid").eqNullSafe(F.col("_before")))
    return (
        changes.withColumn(spec.end, F.lead("_at").over(in_time))
        .where(F.col("_valid").isNotNull())
        .select(
            spec.key,
            *(F.col(f"_valid.{a}") for a in spec.attributes),
            F.col("_at").alias(spec.start),
            spec.end,
            (F.col(spec.end) == open_end()).alias(spec.current),
        )
    )
