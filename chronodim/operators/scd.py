"""Applying staged batches to a current-state dimension (Types 1, 3 and 4).

Batches are applied one after another in arrival order. A batch row matches
every stored row with its non-NULL key; a matched row that the change rule
calls changed takes the batch values and the batch time; unmatched keys are
inserted; NULL keys never match and are always inserted.

Set-based evaluation
--------------------
Looping over batches would run one Spark job per batch. Instead all batches
are applied at once:

* Per batch and key one row survives (a map-side combined ``max_by``), so a
  key's sequence is bounded by the number of batches, not by its row count.
* For the equivalence rules (``blank``, ``null_safe``) and for ``always``,
  the state after batch ``i`` is equivalent to batch row ``i`` whether or not
  it changed. So a row's final value is decided by comparing each batch row
  with the previous batch row of the key (one ``lag`` window), plus one
  comparison of every stored row with the key's first batch row.
* ``strict`` (plain ``<>``) is not transitive: whether batch ``i`` changes the
  row depends on which earlier batch last changed it. Each stored row is
  folded over its key's sorted batch rows with ``aggregate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from chronodim.functions.compare import changed
from chronodim.operators import staging as st
from chronodim.spec import CUSTOMER, DimensionSpec

EQUIVALENCE_RULES = ("blank", "null_safe", "always")


def compare_batches(keyed: DataFrame, spec: DimensionSpec, rule: str) -> DataFrame:
    """Batch rows with ``_first`` (no earlier batch has the key) and ``_differs`` (``rule`` sees a
    change from the key's previous batch row).

    The window reads the attributes as they are, so rows are shuffled without derived copies.
    """
    if rule not in EQUIVALENCE_RULES:
        raise ValueError(f"rule {rule!r} needs the per-key fold")
    w = Window.partitionBy(spec.key).orderBy("batch_time")
    before = {f"_prev_{c}": F.lag(c).over(w) for c in ("batch_time", *spec.attributes)}
    first = F.col("_prev_batch_time").isNull()
    differs = ~first & changed(lambda a: F.col(f"_prev_{a}"), lambda a: F.col(a), spec.attributes, rule)
    return keyed.withColumns(before).withColumns({"_first": first, "_differs": differs}).drop(*before)


def _split_new_keys(dim: DataFrame, keyed: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored rows, first-batch rows of keys not stored yet, and the batch
    sequence that applies to rows already present when it arrives."""
    k = spec.key
    stored_keys = dim.where(F.col(k).isNotNull()).select(k).distinct()
    new = keyed.join(stored_keys, k, "left_anti")
    first_of_new = new.withColumn(
        "_first", F.min("batch_time").over(Window.partitionBy(k))
    ).where(F.col("batch_time") == F.col("_first")).drop("_first")
    sequence = keyed.join(first_of_new.select(k, F.col("batch_time").alias("_bt0")), k, "left").where(
        F.col("_bt0").isNull() | (F.col("batch_time") > F.col("_bt0"))
    ).drop("_bt0")
    return dim, first_of_new, sequence


def key_sequences(keyed: DataFrame, spec: DimensionSpec, rule: str) -> DataFrame:
    """Per key: its first batch row (``_first``) and the batch row of its last
    internal change (``_last``: a batch row that differs from the key's
    previous batch row under ``rule``), each as a struct of attributes and
    ``batch_time``."""
    k = spec.key
    value = F.struct(*spec.attributes, "batch_time")
    return compare_batches(keyed, spec, rule).groupBy(k).agg(
        F.min_by(value, "batch_time").alias("_first"),
        F.max_by(value, F.when(F.col("_differs"), F.col("batch_time"))).alias("_last"),
    )


def apply_sequences(
    stored: DataFrame, per_key: DataFrame, spec: DimensionSpec, rule: str, insert_new: bool = True, mark: bool = False
) -> DataFrame:
    """Final rows after applying :func:`key_sequences` to the ``stored`` rows.

    A stored row takes the last internal change if there is one, else the
    first batch row if that changes it, else stays. A key with no stored row
    was inserted by its first batch row and then follows the same rule. With ``mark``,
    ``_done`` says whether a row was inserted, updated or kept.
    """
    k, attrs = spec.key, list(spec.attributes)
    j = stored.withColumn("_stored", F.lit(True)).join(per_key, k, "left" if not insert_new else "full_outer")
    is_new = F.col("_stored").isNull()
    first_changes = (
        F.col("_stored").isNotNull()
        & F.col("_first").isNotNull()
        & changed(lambda a: F.col(a), lambda a: F.col(f"_first.{a}"), attrs, rule)
    )
    pick_last = F.col("_last").isNotNull()
    pick_first = is_new | first_changes
    out = [F.col(k)]
    for a in attrs:
        out.append(
            F.when(pick_last, F.col(f"_last.{a}")).when(pick_first, F.col(f"_first.{a}")).otherwise(F.col(a)).alias(a)
        )
    out.append(
        F.when(pick_last, F.col("_last.batch_time"))
        .when(pick_first, F.col("_first.batch_time"))
        .otherwise(F.col(spec.updated))
        .alias(spec.updated)
    )
    if mark:
        out.append(
            F.when(is_new, "inserted").when(pick_last | pick_first, "updated").otherwise("kept").alias("_done")
        )
    extra = [c for c in stored.columns if c not in {k, *attrs, spec.updated}]
    return j.select(*out, *extra)


def type1_load(
    dim: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    rule: str = "blank",
    insert_every_new_row: bool = False,
    counts: Observation | None = None,
) -> DataFrame:
    """The dimension after all staged batches (Type 1: overwrite in place).

    ``rule`` is ``blank`` (the scheduled load), ``strict`` (plain ``<>``),
    ``null_safe`` or ``always`` (Type 4 current table: restamp every match).
    With ``insert_every_new_row`` every line of a new key in its first batch is
    inserted, as a plain MERGE does with several source rows of an unmatched key.
    ``counts`` observes ``rows_updated`` and ``rows_inserted`` of an equivalence rule while the
    result is written: what the load as a whole did to the stored rows.

    Plan (equivalence rules): one map-side combined aggregation per batch and
    key, one window and aggregation per key, one join with the stored rows.
    """
    keyed, unkeyed = st.load_batches(staged, spec)
    dim = dim.select(*spec.dimension_columns)
    inserted_null = unkeyed.select(spec.key, *spec.attributes, F.col("batch_time").alias(spec.updated))
    if rule == "strict":
        return fold_load(dim, keyed, spec, rule).unionByName(inserted_null)
    if not insert_every_new_row:
        loaded = apply_sequences(dim, key_sequences(keyed, spec, rule), spec, rule, mark=counts is not None)
        if counts is None:
            return loaded.unionByName(inserted_null)
        marked = loaded.unionByName(inserted_null.withColumn("_done", F.lit("inserted")))
        return marked.observe(
            counts, *(F.count_if(F.col("_done") == done).alias(f"rows_{done}") for done in ("updated", "inserted"))
        ).drop("_done")
    stored, first_of_new, sequence = _split_new_keys(dim, keyed, spec)
    every = st.unique_lines(staged).where(F.col(spec.key).isNotNull()).select(
        spec.key, *spec.attributes, F.col("file_time").alias("batch_time")
    )
    first_of_new = every.join(
        first_of_new.select(spec.key, F.col("batch_time").alias("_b")), spec.key
    ).where(F.col("batch_time") == F.col("_b")).drop("_b")
    initial = stored.unionByName(
        first_of_new.select(spec.key, *spec.attributes, F.col("batch_time").alias(spec.updated))
    )
    per_key = key_sequences(sequence, spec, rule)
    return apply_sequences(initial, per_key, spec, rule, insert_new=False).unionByName(inserted_null)


def type1_change_counts(dim: DataFrame, staged: DataFrame, spec: DimensionSpec = CUSTOMER, rule: str = "blank") -> DataFrame:
    """Per batch and key (together for rows without one): stored rows updated and rows
    inserted by the Type 1 load. Keys that a batch doesn't change may have a row of zeros."""
    if rule not in EQUIVALENCE_RULES:
        raise ValueError("batch counts are computed for equivalence rules")
    k, attrs = spec.key, list(spec.attributes)
    keyed, unkeyed = st.load_batches(staged, spec)
    seq = compare_batches(keyed, spec, rule)
    stored = dim.where(F.col(k).isNotNull()).select(F.col(k).alias("_dk"), F.struct(*attrs).alias("_stored"))
    # The first batch row meets the stored rows, every later one the batch row before it.
    first, is_new = F.col("_first"), F.col("_dk").isNull()
    differs = F.when(first, changed(lambda a: F.col(f"_stored.{a}"), lambda a: F.col(a), attrs, rule)).otherwise(
        F.col("_differs")
    )
    counted = seq.join(stored, F.col(k) == F.col("_dk"), "left").groupBy(k, "batch_time").agg(
        F.count_if(differs & ~(first & is_new)).alias("rows_updated"),
        F.count_if(first & is_new).alias("rows_inserted"),
    )
    return counted.unionByName(
        unkeyed.groupBy(k, "batch_time").agg(F.lit(0).cast("long").alias("rows_updated"), F.count("*").alias("rows_inserted"))
    ).withColumnRenamed("batch_time", "file_time")


def type1_batch_counts(dim: DataFrame, staged: DataFrame, spec: DimensionSpec = CUSTOMER, rule: str = "blank") -> DataFrame:
    """Per batch: files, stored rows updated and rows inserted by the Type 1 load."""
    files = staged.groupBy("file_time").agg(F.count_distinct("source_file").alias("files"))
    counts = type1_change_counts(dim, staged, spec, rule).groupBy("file_time").agg(
        F.sum("rows_updated").alias("rows_updated"), F.sum("rows_inserted").alias("rows_inserted")
    )
    return files.join(counts, "file_time")


def fold_load(
    dim: DataFrame,
    keyed: DataFrame,
    spec: DimensionSpec,
    rule: str,
    prev_column: str | None = None,
    prev_source: str | None = None,
    prev_mode: str | None = None,
) -> DataFrame:
    """Apply keyed batch rows to ``dim`` one after another; NULL keys pass through.

    With ``prev_column`` (Type 3) a changed row copies its stored
    ``prev_source`` value into ``prev_column``: on any change
    (``prev_mode="any_change"``) or only when ``prev_source`` itself changes
    (``"own_change"``). New keys start with ``prev_column`` NULL.

    A key's batch rows, at most one for each batch, are collected in order and
    folded over every stored row of the key.
    """
    k, attrs = spec.key, list(spec.attributes)
    columns = [*attrs, spec.updated, *([prev_column] if prev_column else [])]
    batch_row = F.struct("batch_time", *attrs)
    per_key = keyed.groupBy(k).agg(F.sort_array(F.collect_list(batch_row)).alias("_batches"))

    def taken(batch: Column, prev: Column) -> Column:
        """The row's state once it has the values of ``batch``."""
        values = [batch[a].alias(a) for a in attrs]
        return F.struct(*values, batch["batch_time"].alias(spec.updated), *([prev.alias(prev_column)] if prev_column else []))

    def step(row: Column, batch: Column) -> Column:
        prev = row[prev_source] if prev_column else F.lit(None)
        if prev_mode == "own_change":
            prev = F.when(row[prev_source].eqNullSafe(batch[prev_source]), row[prev_column]).otherwise(prev)
        return F.when(changed(lambda a: row[a], lambda a: batch[a], attrs, rule), taken(batch, prev)).otherwise(row)

    first = F.get("_batches", F.lit(0))
    stored = dim.where(F.col(k).isNotNull()).select(k, F.struct(*columns).alias("_row"))
    is_new = F.col("_row").isNull()
    start = F.coalesce("_row", taken(first, F.lit(None).cast("string")))
    to_apply = F.when(is_new, F.slice("_batches", F.lit(2), F.size("_batches"))).otherwise(F.col("_batches"))
    folded = F.aggregate(F.coalesce(to_apply, F.array().cast(per_key.schema["_batches"].dataType)), start, step)
    out = stored.join(per_key, k, "full_outer").select(k, folded.alias("_row"))
    result = out.select(k, *(F.col("_row")[c].alias(c) for c in columns))
    return result.unionByName(dim.where(F.col(k).isNull()).select(*result.columns))


def type3_load(
    dim: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    prev_column: str = "previous_email",
    prev_source: str = "email",
    prev_mode: str = "any_change",
    rule: str = "strict",
) -> DataFrame:
    """Type 3: keep the prior value of one attribute beside the current one."""
    keyed, unkeyed = st.load_batches(staged, spec)
    if prev_column not in dim.columns:
        dim = dim.withColumn(prev_column, F.lit(None).cast("string"))
    folded = fold_load(dim, keyed, spec, rule, prev_column, prev_source, prev_mode)
    inserted = unkeyed.select(
        spec.key,
        *spec.attributes,
        F.lit(None).cast("string").alias(prev_column),
        F.col("batch_time").alias(spec.updated),
    )
    return folded.unionByName(inserted)
