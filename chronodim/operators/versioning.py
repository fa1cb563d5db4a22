"""Version histories: change sets from a change feed, and merging them in.

A change set has the history's columns plus ``dml_type``: ``I`` opens a
version, ``U`` and ``D`` close the version with the same
``(key, start_time)``. :func:`merge_change_set` applies one to a history.

Type 2 dates the versions of one key against each other (the next strictly
later timestamp of the key ends a version). Type 4 opens every inserted image
as its own version and closes replaced versions at run time, so versions may
overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.functions.compare import changed
from chronodim.functions.timeutil import open_end, ts_literal
from chronodim.operators import changes as ch
from chronodim.operators import staging as st
from chronodim.operators.scd import compare_batches
from chronodim.operators.temporal import current_rows
from chronodim.spec import CUSTOMER, DimensionSpec


def _now(now: dt.datetime | Column) -> Column:
    return ts_literal(now) if isinstance(now, (dt.datetime, str)) else now


def _null_attrs(spec: DimensionSpec) -> list[Column]:
    return [F.lit(None).cast("string").alias(a) for a in spec.attributes]


def scd2_insert_versions(feed: DataFrame, spec: DimensionSpec = CUSTOMER, by: list[str] | None = None) -> DataFrame:
    """Plain inserts as ``I`` versions dated per key (and ``by``) by the next later insert."""
    ins = ch.changes_of(ch.unique_changes(feed), "insert", spec).select(
        spec.key, *spec.attributes, spec.updated, *(by or [])
    )
    dated = st.date_versions(ins, spec.key, spec.updated, spec, by)
    return dated.select(*spec.history_columns, F.lit("I").alias(spec.dml)).distinct()


def type2_rows(
    feed: DataFrame,
    history: DataFrame,
    now,
    spec: DimensionSpec = CUSTOMER,
    now_column: str | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """All Type 2 change-set rows of a feed, tagged with ``_part``
    (``insert``, ``update`` or ``delete``), in one pass over feed and history.

    * ``insert``: plain inserts, dated per key by the next later insert.
    * ``update``: new images (``I``) and, for each key with an old image, its
      current versions (``U``, attributes NULL), dated together per key. A new
      image not later than every such current start is stamped with the run
      time (``now``, or the row's ``now_column``).
    * ``delete``: the current versions of deleted keys, ending at the run time.

    The history is read once: current versions of keys that close a version
    yield their ``U`` and ``D`` rows together. ``by`` splits the dating further
    (for rows that close nothing, such as NULL keys).
    """
    k, attrs = spec.key, list(spec.attributes)
    by = by or []
    f = ch.unique_changes(feed)
    run_time = F.col(now_column) if now_column else _now(now)
    deleting = F.col(spec.action) == "DELETE"
    closing = (
        f.where(deleting & F.col(k).isNotNull())
        .groupBy(k)
        .agg(
            F.max(F.col(spec.is_update).cast("int")).alias("_has_u"),
            F.max((~F.col(spec.is_update)).cast("int")).alias("_has_d"),
            F.max(F.when(~F.col(spec.is_update), run_time)).alias("_d_end"),
        )
    )
    cur = current_rows(history, spec).where(F.col(k).isNotNull()).join(closing, k)
    kinds = F.array_compact(
        F.array(
            F.when(F.col("_has_u") == 1, F.struct(F.lit("U").alias("dml"), F.lit("update").alias("part"))),
            F.when(F.col("_has_d") == 1, F.struct(F.lit("D").alias("dml"), F.lit("delete").alias("part"))),
        )
    )
    ts_type = history.schema[spec.start].dataType
    closers = cur.select(k, spec.start, "_d_end", F.explode(kinds).alias("_c")).select(
        k,
        *_null_attrs(spec),
        F.col(spec.start).alias("_ts"),
        F.when(F.col("_c.dml") == "D", F.col("_d_end")).cast(ts_type).alias("_end"),
        F.col("_c.dml").alias(spec.dml),
        F.col("_c.part").alias("_part"),
        F.lit(None).cast(ts_type).alias("_run"),
        *[F.lit(None).alias(c) for c in by],
    )
    images = f.where((F.col(spec.action) == "INSERT") & F.col(spec.is_update).isNotNull()).select(
        k,
        *attrs,
        F.col(spec.updated).alias("_ts"),
        F.lit(None).cast(ts_type).alias("_end"),
        F.lit("I").alias(spec.dml),
        F.when(F.col(spec.is_update), F.lit("update")).otherwise(F.lit("insert")).alias("_part"),
        run_time.cast(ts_type).alias("_run"),
        *by,
    )
    rows = images.unionByName(closers, allowMissingColumns=True)
    latest_u = F.max(F.when(F.col(spec.dml) == "U", F.col("_ts"))).over(Window.partitionBy(k, "_part", *by))
    stale = (F.col("_part") == "update") & (F.col(spec.dml) == "I") & F.coalesce(F.col("_ts") <= latest_u, F.lit(False))
    rows = rows.withColumn("_ts", F.when(stale, F.col("_run")).otherwise(F.col("_ts")))
    dated = st.date_versions(rows, k, "_ts", spec, ["_part", *by])
    is_delete = F.col("_part") == "delete"
    return dated.select(
        k,
        *attrs,
        spec.start,
        F.when(is_delete, F.col("_end")).otherwise(F.col(spec.end)).alias(spec.end),
        F.when(is_delete, F.lit(False)).otherwise(F.col(spec.current)).alias(spec.current),
        spec.dml,
        "_part",
        *by,
    )


def scd2_update_versions(
    feed: DataFrame,
    history: DataFrame,
    now,
    spec: DimensionSpec = CUSTOMER,
    now_column: str | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """New images as open ``I`` versions plus ``U`` rows closing the versions they
    replace, dated together per key (see :func:`type2_rows`)."""
    rows = type2_rows(feed, history, now, spec, now_column, by)
    return rows.where(F.col("_part") == "update").drop("_part", *(by or [])).distinct()


def delete_versions(
    feed: DataFrame, history: DataFrame, now, spec: DimensionSpec = CUSTOMER, now_column: str | None = None
) -> DataFrame:
    """``D`` rows ending the current versions of deleted keys at the run time."""
    rows = type2_rows(feed, history, now, spec, now_column)
    return rows.where(F.col("_part") == "delete").drop("_part").distinct()


def scd2_change_set(
    feed: DataFrame, history: DataFrame, now, spec: DimensionSpec = CUSTOMER, now_column: str | None = None
) -> DataFrame:
    """Distinct union of insert, update and delete versions (Type 2)."""
    return type2_rows(feed, history, now, spec, now_column).drop("_part").distinct()


def scd4_change_set(
    feed: DataFrame, history: DataFrame, now, spec: DimensionSpec = CUSTOMER, now_column: str | None = None
) -> DataFrame:
    """Type 4: every inserted image opens a version; updated and deleted keys
    close their current versions at the run time. No dating window.

    The closing rows come from one pass over the history (see
    :func:`type2_rows`); only their end differs from Type 2.
    """
    f = ch.unique_changes(feed)
    opens = f.where(F.col(spec.action) == "INSERT").select(
        spec.key,
        *spec.attributes,
        F.col(spec.updated).alias(spec.start),
        open_end().alias(spec.end),
        F.lit(True).alias(spec.current),
        F.lit("I").alias(spec.dml),
    )
    k = spec.key
    run_time = F.col(now_column) if now_column else _now(now)
    closing = (
        f.where((F.col(spec.action) == "DELETE") & F.col(k).isNotNull())
        .groupBy(k)
        .agg(
            F.max(F.col(spec.is_update).cast("int")).alias("_has_u"),
            F.max((~F.col(spec.is_update)).cast("int")).alias("_has_d"),
            F.max(run_time).alias("_end"),
        )
    )
    cur = current_rows(history, spec).where(F.col(k).isNotNull()).join(closing, k)
    kinds = F.array_compact(
        F.array(F.when(F.col("_has_u") == 1, F.lit("U")), F.when(F.col("_has_d") == 1, F.lit("D")))
    )
    closes = cur.select(
        k,
        *_null_attrs(spec),
        spec.start,
        F.col("_end").cast(history.schema[spec.end].dataType).alias(spec.end),
        F.lit(False).alias(spec.current),
        F.explode(kinds).alias(spec.dml),
    )
    return opens.unionByName(closes).distinct()


def merge_change_set(history: DataFrame, change_set: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Apply a change set on ``(key, start_time)``; NULL never matches.

    A history row matched by ``U`` or ``D`` rows takes the smallest of their
    ``end_time`` and is no longer current; an ``I`` row matching no history row
    is inserted; all other rows stay, repeats kept. History is never removed.
    """
    k, s = spec.key, spec.start
    closings = (
        change_set.where(F.col(spec.dml).isin("U", "D") & F.col(k).isNotNull() & F.col(s).isNotNull())
        .groupBy(F.col(k).alias("_ck"), F.col(s).alias("_cs"))
        .agg(F.min(spec.end).alias("_new_end"))
    )
    h = history.select(*spec.history_columns)
    j = h.join(closings, (h[k] == closings["_ck"]) & (h[s] == closings["_cs"]), "left")
    hit = F.col("_ck").isNotNull()
    updated = j.select(
        k,
        *spec.attributes,
        s,
        F.when(hit, F.col("_new_end")).otherwise(F.col(spec.end)).alias(spec.end),
        F.when(hit, F.lit(False)).otherwise(F.col(spec.current)).alias(spec.current),
    )
    opens = change_set.where(F.col(spec.dml) == "I").select(*spec.history_columns)
    # Only identities of keys that open a version can block an insert: reduce
    # the history to those keys first (a semi join against the small change
    # set), so the anti join never shuffles the whole history.
    open_keys = opens.where(F.col(k).isNotNull()).select(k).distinct()
    identities = (
        h.where(F.col(k).isNotNull() & F.col(s).isNotNull())
        .select(k, s)
        .join(open_keys, k, "left_semi")
        .distinct()
    )
    inserted = opens.join(identities, (opens[k] == identities[k]) & (opens[s] == identities[s]), "left_anti")
    return updated.unionByName(inserted)


def with_part(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``history`` with ``part``: ``open`` for current rows and rows of the same key and
    start as a current one, which a refresh may change; ``closed`` for all others."""
    k, s = spec.key, spec.start
    identities = (
        current_rows(history, spec)
        .where(F.col(k).isNotNull() & F.col(s).isNotNull())
        .select(F.col(k).alias("_ok"), F.col(s).alias("_os"))
        .distinct()
    )
    marked = history.join(identities, (F.col(k) == F.col("_ok")) & (F.col(s) == F.col("_os")), "left")
    is_open = F.coalesce(F.col(spec.current), F.lit(False)) | F.col("_ok").isNotNull()
    return marked.select(*spec.history_columns, F.when(is_open, "open").otherwise("closed").alias("part"))


def refresh_open_part(
    opened: DataFrame, closed: DataFrame, feed: DataFrame, now, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """The open part after a Type 2 refresh, with the new ``part`` of each row.

    Of the closed part only keys and starts are read, for customers in the feed: a
    version stored there already isn't inserted again.
    """
    k, s = spec.key, spec.start
    touched = feed.where(F.col(k).isNotNull()).select(k).distinct()
    stored = closed.select(k, s).join(touched, k, "left_semi")
    changes = scd2_change_set(feed, opened, now, spec).join(stored, [k, s], "left_anti")
    return with_part(merge_change_set(opened, changes, spec), spec)


def version_events(history: DataFrame, events: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Apply per-key change events (key, ``event_time``, attributes) to ``history``.

    At each event of a key, every version of the key that is current at that
    moment ends at the event time, and the event opens a new version that
    stays open and current until the key's next event. Rows of keys without
    events are returned unchanged.
    """
    k = spec.key
    w = Window.partitionBy(k).orderBy("event_time")
    opened = events.withColumn("_next", F.lead("event_time").over(w)).select(
        k,
        *spec.attributes,
        F.col("event_time").alias(spec.start),
        F.coalesce(F.col("_next"), open_end()).alias(spec.end),
        F.col("_next").isNull().alias(spec.current),
    )
    # Derived from the dated events, so both uses share the events' one shuffle.
    first_event = opened.groupBy(F.col(k).alias("_ek")).agg(F.min(spec.start).alias("_first"))
    h = history.select(*spec.history_columns)
    j = h.join(first_event, h[k] == first_event["_ek"], "left")
    closes = F.col("_first").isNotNull() & (F.col(spec.current) == F.lit(True))
    closed = j.select(
        k,
        *spec.attributes,
        spec.start,
        F.when(closes, F.col("_first")).otherwise(F.col(spec.end)).alias(spec.end),
        F.when(closes, F.lit(False)).otherwise(F.col(spec.current)).alias(spec.current),
    )
    return closed.unionByName(opened)


def type1_change_events(dim: DataFrame, staged: DataFrame, spec: DimensionSpec = CUSTOMER, rule: str = "blank") -> DataFrame:
    """Per non-NULL key, the batches in which the Type 1 load changed or
    inserted its rows, with the key's new values (one event per batch).

    A key's first batch row is an event when the key is new or differs from
    one of its stored rows; every later batch row is an event when it differs
    from the key's previous batch row (the rule is an equivalence, so after a
    batch all rows of the key are equivalent to that batch's row).
    """
    k, attrs = spec.key, list(spec.attributes)
    keyed, _ = st.load_batches(staged, spec)
    seq = compare_batches(keyed, spec, rule)
    internal = seq.where("_differs")
    first = seq.where("_first").select(k, "batch_time", *attrs)
    stored = dim.where(F.col(k).isNotNull()).select(
        F.col(k).alias("_dk"), *[F.col(a).alias(f"_d_{a}") for a in attrs]
    )
    j = first.join(stored, first[k] == stored["_dk"], "left")
    is_event = F.col("_dk").isNull() | changed(lambda a: F.col(f"_d_{a}"), lambda a: F.col(a), attrs, rule)
    first_events = j.where(is_event).select(k, "batch_time", *attrs).distinct()
    events = first_events.unionByName(internal.select(k, "batch_time", *attrs))
    return events.withColumnRenamed("batch_time", "event_time")


def touch_events(staged: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Type 4: every batch containing a non-NULL key is an event with the batch values."""
    keyed, _ = st.load_batches(staged, spec)
    return keyed.select(spec.key, F.col("batch_time").alias("event_time"), *spec.attributes)


def _apply_change_set(versions: Column, changes: Column, spec: DimensionSpec) -> Column:
    """One key's ``versions`` after one of its change sets, by the rules of :func:`type2_rows`
    and :func:`merge_change_set`."""
    at, images, updated, deleted = (changes[c] for c in ("at", "images", "updated", "deleted"))
    attrs = list(spec.attributes)

    def starts(rows: Column) -> Column:
        return F.transform(rows, lambda v: v[spec.start])

    current = starts(F.filter(versions, lambda v: v[spec.current]))
    replaced = F.when(updated, current).otherwise(F.slice(current, F.lit(1), F.lit(0)))
    latest = F.array_max(replaced)
    dated = F.transform(
        images,
        lambda i: F.struct(
            *(i[a].alias(a) for a in attrs),
            F.when(i["update"] & F.coalesce(i["ts"] <= latest, F.lit(False)), at).otherwise(i["ts"]).alias(spec.start),
            i["update"].alias("update"),
        ),
    )
    # Updates and inserts are dated apart. Replaced versions end where an update begins.
    updates = F.concat(starts(F.filter(dated, lambda i: i["update"])), replaced)
    inserts = starts(F.filter(dated, lambda i: ~i["update"]))

    def next_later(times: Column, start: Column) -> Column:
        return F.array_min(F.filter(times, lambda t: t > start))

    def opened(i: Column) -> Column:
        later = F.when(i["update"], next_later(updates, i[spec.start])).otherwise(next_later(inserts, i[spec.start]))
        return F.struct(
            *(i[a].alias(a) for a in attrs),
            i[spec.start].alias(spec.start),
            F.coalesce(later, open_end()).alias(spec.end),
            later.isNull().alias(spec.current),
        )

    def closed(v: Column) -> Column:
        end = F.least(
            F.when(updated, F.coalesce(next_later(updates, v[spec.start]), open_end())), F.when(deleted, at)
        )
        hit = (updated | deleted) & F.coalesce(F.array_contains(current, v[spec.start]), F.lit(False))
        return F.struct(
            *(v[a].alias(a) for a in attrs),
            v[spec.start].alias(spec.start),
            F.when(hit, end).otherwise(v[spec.end]).alias(spec.end),
            F.when(hit, F.lit(False)).otherwise(v[spec.current]).alias(spec.current),
        )

    known = starts(versions)
    new = F.filter(
        F.array_distinct(F.transform(dated, opened)),
        lambda i: ~F.coalesce(F.exists(known, lambda s: s == i[spec.start]), F.lit(False)),
    )
    return F.concat(F.transform(versions, closed), new)


def apply_change_groups(
    history: DataFrame, feed: DataFrame, spec: DimensionSpec = CUSTOMER, group_column: str = "commit_time"
) -> DataFrame:
    """Apply a feed holding several change sets, one per ``group_column`` value,
    in order, as Type 2 changes. Each set closes versions at its own time.

    Keys are independent, so each key's sets are folded over its versions, all in one job.
    The fold holds only versions that a set can touch: current ones, and those that begin
    when a current one or a change of the key does. All others pass by it unread, so a
    key with a long past is as light as any other.
    """
    k, s, attrs = spec.key, spec.start, list(spec.attributes)
    f = ch.unique_changes(feed)
    # Rows without a key never match or close a version; they only open versions.
    opened = type2_rows(f.where(F.col(k).isNull()), history, None, spec, group_column, [group_column]).where(
        F.col(spec.dml) == "I"
    ).drop("_part").distinct()

    is_insert = (F.col(spec.action) == "INSERT") & F.col(spec.is_update).isNotNull()
    is_delete = F.col(spec.action) == "DELETE"
    image = F.struct(*attrs, F.col(spec.updated).alias("ts"), F.col(spec.is_update).alias("update"))
    sets = (
        f.where(F.col(k).isNotNull())
        .groupBy(k, F.col(group_column).alias("at"))
        .agg(
            F.collect_list(F.when(is_insert, image)).alias("images"),
            F.coalesce(F.max(is_delete & F.col(spec.is_update)), F.lit(False)).alias("updated"),
            F.coalesce(F.max(is_delete & ~F.col(spec.is_update)), F.lit(False)).alias("deleted"),
        )
        .groupBy(k)
        .agg(F.sort_array(F.collect_list(F.struct("at", "images", "updated", "deleted"))).alias("_sets"))
    )
    moments = F.concat(
        F.transform("_sets", lambda c: c["at"]), F.flatten(F.transform("_sets", lambda c: F.transform(c["images"], lambda i: i["ts"])))
    )
    h = history.select(*spec.history_columns)
    current = current_rows(h, spec).where(F.col(k).isNotNull() & F.col(s).isNotNull()).select(k, s)
    beside = current.distinct().withColumn("_beside", F.lit(True))
    placed = h.join(sets.withColumn("_moments", moments).drop("_sets"), k, "left").join(beside, [k, s], "left")
    touched = F.col("_moments").isNotNull() & (
        F.coalesce(F.col(spec.current), F.lit(False)) | F.col("_beside").isNotNull() | F.coalesce(F.array_contains("_moments", F.col(s)), F.lit(False))
    )
    placed = placed.withColumn("_touched", touched)
    version = F.struct(*attrs, s, spec.end, spec.current)
    versions = placed.where("_touched").groupBy(k).agg(F.collect_list(version).alias("_versions"))
    kind = versions.schema["_versions"].dataType
    folded = sets.join(versions, k, "left").select(
        k,
        F.inline(
            F.aggregate("_sets", F.coalesce("_versions", F.array().cast(kind)), lambda v, c: _apply_change_set(v, c, spec).cast(kind))
        ),
    )
    columns = spec.history_columns
    return placed.where(~F.col("_touched")).select(*columns).unionByName(folded.select(*columns)).unionByName(opened.select(*columns))
