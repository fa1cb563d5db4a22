"""Row-level change feeds: kinds of images and the net diff of two snapshots.

A feed row is a dimension row plus ``change_action`` (``INSERT``/``DELETE``)
and ``change_is_update``:

=================  ========  =========
change             action    is_update
=================  ========  =========
insert             INSERT    false
update, new image  INSERT    true
update, old image  DELETE    true
delete             DELETE    false
=================  ========  =========
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.spec import CUSTOMER, DimensionSpec

KINDS = {
    "insert": ("INSERT", False),
    "after_image": ("INSERT", True),
    "before_image": ("DELETE", True),
    "delete": ("DELETE", False),
}


def unique_changes(feed: DataFrame) -> DataFrame:
    """Feed rows equal in all columns counted once (redelivered rows removed)."""
    return feed.distinct()


def is_kind(kind: str, spec: DimensionSpec = CUSTOMER) -> Column:
    action, update = KINDS[kind]
    return (F.col(spec.action) == F.lit(action)) & (F.col(spec.is_update) == F.lit(update))


def changes_of(feed: DataFrame, kind: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Rows of one kind: ``insert``, ``after_image``, ``before_image`` or ``delete``."""
    return feed.where(is_kind(kind, spec))


def kind_label(spec: DimensionSpec = CUSTOMER) -> Column:
    col = F.lit(None).cast("string")
    for name in reversed(list(KINDS)):
        col = F.when(is_kind(name, spec), F.lit(name)).otherwise(col)
    return col


def keys_of(feed: DataFrame, kind: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Distinct non-NULL keys having a row of ``kind``."""
    return changes_of(feed, kind, spec).where(F.col(spec.key).isNotNull()).select(spec.key).distinct()


def summarize_kinds(feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    rows = unique_changes(feed).withColumn("kind", kind_label(spec)).where(F.col("kind").isNotNull())
    return rows.groupBy("kind").agg(
        F.count("*").alias("rows"),
        F.count_distinct(spec.key).alias("distinct_keys"),
        F.min(spec.commit).alias("first_commit"),
        F.max(spec.commit).alias("last_commit"),
    )


def changed_buckets(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The buckets of ``rows`` (``_bucket``, ``_after``) that differ between both snapshots.

    A bucket's digest adds up two hashes of its rows, which is the same in any order.
    """
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    values = [*columns, *(F.col(c).isNull() for c in columns)]
    sign = F.when(F.col("_after"), 1).otherwise(-1)
    digests = [
        F.sum(sign * F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")).alias(f"_digest{salt}") for salt in (1, 2)
    ]
    return rows.groupBy("_bucket").agg(*digests).where("_digest1 != 0 OR _digest2 != 0").select("_bucket")


def capture_changes(
    before: DataFrame, after: DataFrame, spec: DimensionSpec = CUSTOMER, buckets: int = 10_000
) -> DataFrame:
    """Net change feed turning snapshot ``before`` into ``after``.

    Rows of each non-NULL key are compared as multisets of whole rows (NULL
    equal to NULL). A key only in ``after`` gives plain inserts, a key only in
    ``before`` plain deletes, and a key in both gives old images (``DELETE``,
    update) for rows that disappeared and new images (``INSERT``, update) for
    rows that appeared. NULL-key rows are left out.

    Keys are dealt into ``buckets``. Only buckets whose digests differ are
    shuffled and compared, so the cost of the comparison follows the changes.
    """
    columns, k = spec.dimension_columns, spec.key
    both = (
        before.select(*columns, F.lit(False).alias("_after"))
        .unionByName(after.select(*columns, F.lit(True).alias("_after")))
        .where(F.col(k).isNotNull())
        .withColumn("_bucket", F.pmod(F.xxhash64(k), F.lit(buckets)))
    )
    # At most one row for each bucket.
    compared = both.join(F.broadcast(changed_buckets(both, columns)), "_bucket", "left_semi")
    added = F.count_if("_after") - F.count_if(~F.col("_after"))
    of_key = Window.partitionBy(k)
    rows = (
        compared.groupBy(*columns)
        .agg(added.alias("_added"), F.max("_after").alias("_in_after"), F.min("_after").alias("_only_after"))
        .withColumn("_both", F.max("_in_after").over(of_key) & ~F.min("_only_after").over(of_key))
        .where("_added != 0")
    )
    return rows.select(
        *columns,
        F.when(F.col("_added") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE")).alias(spec.action),
        F.col("_both").alias(spec.is_update),
        F.explode(F.array_repeat(F.lit(1), F.abs("_added").cast("int"))).alias("_n"),
    ).drop("_n")


def undo_changes(dim: DataFrame, feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``dim`` as it stood before the commits of ``feed``.

    Undoing a commit takes out the rows it inserted, found by key and timestamp since
    their attributes may have been corrected later, and puts back the rows it deleted.
    Undone from the latest commit on, a row put back stays unless an earlier commit had
    inserted it. So the first insert of each key and timestamp decides about every row,
    and one join undoes all commits.
    """
    identity = [spec.key, spec.updated]
    changes = unique_changes(feed)
    inserted = (
        changes.where(F.col(spec.action) == "INSERT")
        .groupBy(*(F.col(c).alias(f"_{c}") for c in identity))
        .agg(F.min(spec.commit).alias("_first"))
    )
    columns = spec.dimension_columns
    deleted = changes.where(F.col(spec.action) == "DELETE").select(*columns, F.col(spec.commit).alias("_commit"))
    rows = dim.select(*columns).unionByName(deleted, allowMissingColumns=True)
    same = F.lit(True)
    for c in identity:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    stays = F.col("_first").isNull() | F.coalesce(F.col("_commit") <= F.col("_first"), F.lit(False))
    return rows.join(inserted, same, "left").where(stays).select(*columns)
