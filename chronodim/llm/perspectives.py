"""Chat formatting by perspective: every participant of a dialogue is the assistant once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.rows import column
from chronodim.session import cut_lineage

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Turns without a number have parts from here on.
_UNNUMBERED = 1 << 40


def _header(turn: Column, speaker: Column) -> Column:
    """How ``turn`` is introduced while ``speaker`` is the assistant."""
    return (
        F.when(turn["role"] == speaker, F.lit(f"{OPEN}assistant\n"))
        .when(turn["role"] == "system", F.lit(f"{OPEN}system\n"))
        .otherwise(F.concat(F.lit(f"{OPEN}user name="), F.coalesce(turn["role"], F.lit("unknown")),
                            F.lit("\n")))
    )


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """The turns of each (dialogue, block), the part they belong to, and the dialogue's number of blocks.

    A block holds turns of neighbouring numbers. Blocks go on filling a part until it has
    ``size`` turns, so that wide gaps between turn numbers don't tear a dialogue apart.
    """
    of_dialogue = Window.partitionBy("dialogue")
    before = F.sum("size").over(of_dialogue.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    filled = F.floor(F.coalesce(before, F.lit(0)) / size)
    # Turns are counted by their hash, so that only one shuffle moves the texts.
    parts = (
        turns.groupBy("dialogue", "block")
        .agg(F.count_distinct(F.xxhash64("turn", "role", "text")).alias("size"))
        .select(
            "dialogue",
            "block",
            F.when(F.col("block") < _UNNUMBERED, filled).otherwise(F.col("block")).alias("part"),
            F.count("*").over(of_dialogue).alias("blocks"),
        )
    )
    told = turns.groupBy("dialogue", "block").agg(F.collect_set(F.struct("turn", "role", "text")).alias("turns"))
    return told.join(parts, ["dialogue", "block"])


def _speakers(turns: str) -> Column:
    roles = F.array_distinct(F.transform(turns, lambda t: t["role"]))
    return F.explode(F.filter(roles, lambda role: role != "system")).alias("speaker")


def _context(parts: DataFrame, turns: int) -> DataFrame:
    """What precedes each later part: the system turns of the first, and the last ``turns`` before it."""
    numbered = parts.where(F.col("part") < _UNNUMBERED)
    last = numbered.groupBy("dialogue").agg(F.max("part").alias("last")).where("last > 0")
    system = (
        numbered.where("part = 0")
        .select("dialogue", F.filter("turns", lambda t: t["role"] == "system").alias("system"))
        .join(last, "dialogue")
        .select("dialogue", F.explode(F.sequence(F.lit(1).cast("long"), F.col("last"))).alias("part"), "system")
    )
    recent = F.reverse(F.slice(F.reverse("turns"), 1, turns))
    before = numbered.join(last, "dialogue", "left_semi").select(
        "dialogue", (F.col("part") + 1).alias("part"), recent.alias("recent")
    )
    told = F.concat("system", F.array_except("recent", "system"))
    return system.join(before, ["dialogue", "part"]).select("dialogue", "part", told.alias("context"))


def rotate_perspectives(
    df: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_example: int = 64,
    context_turns: int = 4,
) -> DataFrame:
    """Training examples (conv_id, speaker, part, n_context, n_turns, text, loss_spans).

    For every participant the dialogue is rendered with that speaker as assistant
    and the others as named users; ``loss_spans`` are the code-point ranges, end
    exclusive, of what the assistant says with its closing mark. System turns are
    context for all and take no perspective.

    A dialogue of more than ``turns_per_example`` turns goes on in further parts of about that
    many, at most twice as many, so no row holds an unbounded dialogue. Every later part
    begins with ``n_context`` turns told before: the system turns of the first part and the
    last ``context_turns``. They are never in ``loss_spans``. The parts' other ``n_turns`` turns,
    joined in order, are the whole dialogue.

    Fully equal rows are one turn. Different rows with one turn number follow each
    other by role and text; every turn without a number is a part of its own, after
    all others and without context. A null role is a user called unknown and takes no
    perspective; a null text is empty. Every row without a conversation is a dialogue of its
    own. A dialogue without participants has no examples.
    """
    told = df.select(
        column(conversation).alias("conv_id"),
        column(turn).alias("turn"),
        column(role).alias("role"),
        F.coalesce(column(text), F.lit("")).alias("text"),
    )
    # Rows that belong nowhere may be many, so each stands alone by its hash.
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(0)
    turns = told.withColumns({
        "dialogue": F.struct("conv_id", alone.alias("alone")),
        "block": F.coalesce(
            F.floor(F.col("turn") / turns_per_example),
            F.lit(_UNNUMBERED) + F.shiftrightunsigned(F.xxhash64("role", "text"), 2),
        ),
    })
    blocks = cut_lineage(_blocks(turns, turns_per_example))
    # Most dialogues lie in one block and need nothing from elsewhere.
    complete = blocks.where("blocks = 1").select("dialogue", "part", F.sort_array("turns").alias("turns"), _speakers("turns"))
    torn = blocks.where("blocks > 1")
    parts = torn.groupBy("dialogue", "part").agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))
    views = parts.select("dialogue", "part").join(torn.select("dialogue", _speakers("turns")).distinct(), "dialogue")
    later = parts.join(_context(parts, context_turns), ["dialogue", "part"], "left").join(views, ["dialogue", "part"])
    seen = later.unionByName(complete, allowMissingColumns=True)

    def pieces(turns: str, own: bool) -> Column:
        return F.transform(
            turns,
            lambda t: F.struct(
                _header(t, F.col("speaker")).alias("head"),
                F.concat(t["text"], F.lit(CLOSE)).alias("body"),
                (F.coalesce(t["role"] == F.col("speaker"), F.lit(False)) & F.lit(own)).alias("own"),
            ),
        )

    length = F.transform("pieces", lambda p: F.length(p["head"]) + F.length(p["body"]))

    def span(p: Column, i: Column) -> Column:
        end = F.aggregate(F.slice("length", F.lit(1), i + 1), F.lit(0), lambda a, n: a + n)
        return F.when(p["own"], F.struct((end - F.length(p["body"])).alias("start"), end.alias("end")))

    return (
        seen.withColumn("context", F.coalesce("context", F.slice("turns", 1, 0)))
        .withColumn("pieces", F.concat(pieces("context", False), pieces("turns", True)))
        .withColumn("length", length)
        .select(
            "dialogue.conv_id",
            "speaker",
            "part",
            F.size("context").alias("n_context"),
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
            F.array_compact(F.transform("pieces", span)).alias("loss_spans"),
        )
    )
