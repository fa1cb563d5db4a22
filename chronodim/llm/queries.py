"""Ready jobs over the document, page and conversation tables, one function each.

Every function takes (spark, base_dir), reads ``<base_dir>/<table>.parquet`` whole and
returns digests of what its operator made, small enough to keep beside the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.llm.cell_clusters import cluster_vectors
from chronodim.llm.copies import mark_copies
from chronodim.llm.hash_tree import assign_shards, even_tree, with_new_region
from chronodim.llm.mixing import mix_sources
from chronodim.llm.neighbours import with_next
from chronodim.llm.order_minhash import add_signature, as_text, likeness
from chronodim.llm.page_text import extract_main_text
from chronodim.llm.perspectives import rotate_perspectives
from chronodim.llm.piece_codec import encode_and_decode
from chronodim.llm.ranked_search import rank_documents
from chronodim.llm.secrets import KINDS, find_secrets
from chronodim.llm.simhash_groups import group_near_copies
from chronodim.llm.token_counts import count_tokens
from chronodim.llm.toxic_sentences import SentenceScorer, fit_scorer, score_toxicity
from chronodim.session import new_work_dir
from chronodim.sources.tables import read_table, write_table

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOXIC_FROM = 0.3
CONTEXT_TOKENS = 1024
BENCHMARK_MATCHES_SQL = Path(__file__).with_name("benchmark_matches.sql").read_text()


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards by key, and where each goes when a 41st shard joins."""
    tree = even_tree(regions=4, racks=5, shards=2)
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(_text()) + 16).cast("long").alias("size"),
        F.crc32(_text()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(documents, "doc_id", tree, with_new_region(tree))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the copy that stays and the size of its group of equal texts."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return mark_copies(documents).drop("text")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(documents, SOURCE_WEIGHTS, MAX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def order_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are.

    The edit replaces the last third of a text by the beginning of the next document
    in descending order of doc_id. The fingerprint of the next document itself shows
    how alike unrelated texts look.
    """
    documents = read_table(spark, base_dir, "documents").select("doc_id", _text().alias("text"))
    signed = add_signature(documents, "text", "signature")
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = with_next(signed, "doc_id", ["text", "signature"]).select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        "signature",
        F.col("next.signature").alias("next_signature"),
        F.concat(
            F.substr("text", F.lit(1), length - third), F.substr("next.text", F.lit(1), third)
        ).alias("edited"),
    )
    both = add_signature(edited, "edited", "edited_signature")
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and how many look live."""
    # Ids may repeat, so a document is known by its text as well.
    name = F.struct("doc_id", F.xxhash64(_text()).alias("text_hash")).alias("name")
    documents = read_table(spark, base_dir, "documents").select(name, "doc_id", "text", "source")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.concat_ws(":", "kind", "start", "end")
    by_document = (
        find_secrets(documents, key="name")
        .select("id", "kind", "live", "start", order.alias("order"), span.alias("span"))
        .distinct()
        .groupBy("id")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS),
            F.count_if("live").alias("n_live"),
            F.sort_array(F.collect_list(F.struct("start", "order", "kind", "span"))).alias("found"),
        )
    )
    base = F.filter("found", lambda s: s["kind"] != "bare")
    count = {name: F.coalesce(name, F.lit(0)) for name in ("n_assign", "n_access", "n_hex", "n_live")}

    def joined(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: s["span"]), ","), F.lit(""))

    return documents.select("doc_id", "name").join(by_document, F.col("name").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        *(count[name].alias(name) for name in ("n_assign", "n_access", "n_hex")),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        count["n_live"].alias("n_live"),
    )


def piece_digests(documents: DataFrame) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of each document."""
    coded = encode_and_decode(documents.select("doc_id", "text"))
    return coded.select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again."""
    return piece_digests(read_table(spark, base_dir, "documents"))


def held_out() -> Column:
    """A quarter of the documents by their id, whose labels train nothing."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scorer(spark: SparkSession, base_dir: str) -> SentenceScorer:
    """The sentence scorer trained on the labels that aren't held out."""
    return fit_scorer(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels").where(~held_out())
    )


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document and its most suspicious sentence."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    rated = score_toxicity(documents, toxicity_scorer(spark, base_dir))
    worst = F.array_max(
        F.transform("suspicious", lambda s: F.struct(s["probability"], s["start"], s["end"]))
    )
    return rated.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        worst["start"].alias("worst_start"),
        worst["end"].alias("worst_end"),
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash of every document and its group of near copies."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return group_near_copies(documents, shingle=3, radius=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def chat_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as training text, once for each participant."""
    return rotate_perspectives(read_table(spark, base_dir, "conversations"))


def document_token_counts(
    spark: SparkSession, base_dir: str, tokenizer_path: str | None = None, cache: str | None = None
) -> DataFrame:
    """The tokens of every document, and whether they exceed a model's context.

    Name a ``cache`` folder to keep the counts for later runs. The tokenizer is by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, path, cache).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by ranked lexical search."""
    return rank_documents(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=10
    ).select("item_id", "rank", "doc_id", "score")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding in one of eight clusters, with the clusters' inertia and centroid."""
    folder = new_work_dir(spark, "embedding-clusters")
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    write_table(cluster_vectors(vectors, dimensions=64, clusters=8, rounds=10).drop("embedding"), folder)
    clustered = spark.read.parquet(folder)
    spread = clustered.groupBy("cluster").agg(  # one row for each cluster
        F.sum("distance").alias("cluster_inertia"),
        F.sha2(F.array_join(F.first("centroid"), ","), 256).alias("centroid_sha256"),
    )
    inertia = F.lit(clustered.agg(F.sum("distance")).first()[0]).cast("long")
    return clustered.join(F.broadcast(spread), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256"
    )
