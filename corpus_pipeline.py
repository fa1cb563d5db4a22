"""From raw documents to encoded training text, stage by stage.

``run`` writes what each stage keeps as Parquet into the shared checkpoint folder and
reads it again for the next, so that a lost executor never repeats earlier stages.
The first stage numbers the rows, as ids may repeat or be missing. Once written, the
numbers stay the same, and later stages tell rows apart by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.llm.copies import mark_copies
from chronodim.llm.mixing import mix_sources
from chronodim.llm.queries import MAX_EPOCHS, SOURCE_WEIGHTS, TOXIC_FROM, piece_digests, toxicity_scorer
from chronodim.llm.simhash_groups import group_near_copies
from chronodim.llm.toxic_sentences import score_toxicity
from chronodim.session import new_work_dir
from chronodim.sources.tables import read_table, write_table


def _ranked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``rank``, unique and lowest for the smallest id; rows without id come last."""
    return docs.withColumn("rank", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number"))


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the limit, with a unique ``row_number``."""
    rated = score_toxicity(docs, toxicity_scorer(spark, base_dir))
    clean = rated.where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)
    return clean.withColumn("row_number", F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_copies(_ranked(docs), key="rank").where("kept").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    grouped = group_near_copies(_ranked(docs), key="rank", shingle=3, radius=3)
    dropped = grouped.where("rank != component_id").select("rank.row_number")
    return docs.join(dropped, "row_number", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out, so that sources have their target weights."""
    taken = mix_sources(docs, SOURCE_WEIGHTS, MAX_EPOCHS).where("copies > 0")
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return taken.withColumn("copies", repeats).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mix in pieces of the tokenizer: counts and digests of each document."""
    return piece_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir`` and return the last one's result."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        write_table(stage(spark, docs, base_dir), path)
        docs = spark.read.parquet(path)
    return docs
