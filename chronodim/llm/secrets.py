"""Secret scanning, judged by who owns a value across the whole corpus.

Patterns find candidate credentials. A value that many owners carry is a copied
example; one that a single owner carries looks live. A live-looking value is then
also reported where it stands without the context that gave it away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.rows import column
from chronodim.session import cut_lineage

# Kinds in their order: pattern, the group that holds the value, its least length.
# The patterns of the last three match whole runs of their characters.
KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "bare": (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{16,}", 0, 16),
}


def _matches(text: Column, pattern: str, group: int) -> Column:
    """The matches of ``pattern``, each with its value and the length of the text before it."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    lengths = F.transform(whole, lambda m: F.length(m))
    return F.when(
        F.regexp_like(text, F.lit(pattern)),
        F.arrays_zip(lengths.alias("length"), value.alias("value"), gaps.alias("gap")),
    )


def candidates(df: DataFrame, key: str, text: str, owner: str) -> DataFrame:
    """Every match as (id, owner, kind, start, end, value), in code points, end exclusive."""
    body = F.coalesce(column(text), F.lit(""))
    found = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.lit(least).alias("least"),
                     _matches(F.col("body"), pattern, group).alias("matches"))
            for kind, (pattern, group, least) in KINDS.items()
        )
    )
    texts = df.select(
        column(key).alias("id"), column(owner).alias("owner"), body.alias("body"),
        F.monotonically_increasing_id().alias("line"),
    )
    each = (
        texts.select("line", "id", "owner", F.explode(found).alias("f"))
        .where("f.matches IS NOT NULL")
        .select("line", "id", "owner", "f.kind", "f.least", F.posexplode("f.matches").alias("n", "m"))
        .where("m.length IS NOT NULL")
    )
    so_far = Window.partitionBy("line", "kind").orderBy("n")
    return (
        each.withColumn("end", F.sum(F.col("m.gap") + F.col("m.length")).over(so_far))
        .where(F.length("m.value") >= F.col("least"))
        .select("line", "id", "owner", "kind", (F.col("end") - F.col("m.length")).alias("start"),
                "end", F.col("m.value").alias("value"))
    )


def find_secrets(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    live_owners: int = 1,
    live_repositories: int = 20,
) -> DataFrame:
    """Every secret as (id, kind, start, end, value, repositories, owners, live).

    ``repositories`` counts the distinct keys and ``owners`` the distinct owners that
    carry the value anywhere. It is ``live`` with up to ``live_owners`` owners and up to
    ``live_repositories`` repositories; more of either make it a copied example. Kind ``bare`` is a live value that another match gave away
    elsewhere and that stands here without context, where no other match ends.

    Null texts are empty. A null key or owner counts as one more repository or owner.
    Repeated rows are each reported and count once. An empty table has no secrets.
    """
    found = cut_lineage(candidates(df, key, text, owner).withColumn("digest", F.xxhash64("value")))
    shown = (F.col("kind") != "bare").cast("int")
    holders = (
        found.groupBy("digest", "owner", "id")
        .agg(F.max(shown).alias("shown"))
        .groupBy("digest", "owner")
        .agg(F.count("*").alias("repositories"), F.max("shown").alias("shown"))
        .groupBy("digest")
        .agg(
            F.sum("repositories").alias("repositories"),
            F.count("*").alias("owners"),
            F.max("shown").alias("shown"),
        )
    )
    covered = F.max(shown).over(Window.partitionBy("line", "end"))
    return (
        found.withColumn("covered", covered)
        .where("kind != 'bare' OR covered = 0")
        .join(holders, "digest")
        .withColumn("live", (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories))
        .where("kind != 'bare' OR (shown = 1 AND live)")
        .select("id", "kind", "start", "end", "value", "repositories", "owners", "live")
    )
