"""Ranked lexical search: documents grouped by the terms of a query that they hold.

A first pass turns the documents into postings of the queried terms and counts what the
weights need. The second goes through them in small blocks. For each query the terms'
presence bitmaps give every document a mask of the terms it holds. All documents with
one mask share a highest possible score, so masks are taken from the highest down, and
a block is done once no mask left can reach the query's best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.rows import column
from chronodim.session import new_work_dir
from chronodim.sources.tables import write_table

_NO_ID = np.iinfo(np.int64).max
# Terms times documents held at once while ranking.
_BLOCK_CELLS = 4_000_000

# ASCII letters and digits and all other scripts make up terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else ord(" ") for b in range(128)
) + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_TERM_BYTES).split() if text else []


def _postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document with terms: its length in terms, the queried ones and their counts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                terms = terms_of(text)
                if terms:
                    counts = Counter(terms)
                    known = [(vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys()]
                    found.append((key, len(terms), [t for t, _ in known], [n for _, n in known]))
            columns = zip(*found) if found else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)],
                ["id", "length", "terms", "counts"],
            )

    return documents.mapInArrow(scan, "id long, length long, terms array<int>, counts array<long>")


def _groups(presence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``presence`` (terms by documents) grouped by equality: first member, group of each."""
    bits = np.packbits(presence, axis=0)
    words = np.zeros((presence.shape[1], -(-len(bits) // 8) * 8), np.uint8)
    words[:, : len(bits)] = bits.T
    group = np.zeros(len(words), np.int64)
    for word in words.view(np.uint64).T:
        distinct, at = np.unique(word, return_inverse=True)
        _, first, group = np.unique(group * len(distinct) + at, return_index=True, return_inverse=True)
    return first, group


class BestDocuments:
    """The ``keep`` highest-scoring documents of one query, from any number of blocks."""

    def __init__(self, terms: list[int], weights: list[int], keep: int):
        self.terms = np.array(terms, np.int64)
        self.weights = np.array(weights, np.int64)
        self.keep = keep
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    @property
    def needed(self) -> int:
        """The lowest score that still matters; at a tie the smaller id wins."""
        return int(self.scores[-1]) if len(self.scores) == self.keep else 1

    def take(self, ids: np.ndarray, impact: np.ndarray, highest: np.ndarray) -> None:
        """Rank one block, given each term's impact by document and its highest there."""
        most = self.weights * highest[self.terms]
        if most.sum() < self.needed:
            return
        own = impact[self.terms]
        first, group = _groups(own > 0)
        ceiling = most @ (own[:, first] > 0)
        order = np.argsort(-ceiling[group], kind="stable")
        ceilings, at, step = ceiling[group][order], 0, 2 * self.keep
        while at < len(order) and ceilings[at] >= self.needed:
            chosen = order[at : at + step]
            self._merge(ids[chosen], self.weights @ own[:, chosen])
            at, step = at + step, 2 * step

    def _merge(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        best = np.lexsort((ids, -scores))[: self.keep]
        self.ids, self.scores = ids[best], scores[best]


def _rank(postings: DataFrame, queries: list[tuple], n_terms: int, documents: int, total: int, keep: int) -> DataFrame:
    """The best documents of every query in each task."""
    size = max(64, _BLOCK_CELLS // max(1, n_terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(terms, weights, keep) for terms, weights in queries]
        for batch in (b.slice(at, size) for b in batches for at in range(0, b.num_rows, size)):
            ids = batch["id"].fill_null(_NO_ID).to_numpy()
            length = batch["length"].to_numpy()
            held = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
            counts = batch["counts"].flatten().to_numpy()
            norm = 25 + 75 * length * documents // total
            impact = np.zeros((n_terms, len(ids)), np.int64)
            impact[batch["terms"].flatten().to_numpy(), held] = (
                1_000_000_000 * counts // (1000 * counts + 8 * norm[held])
            )
            highest = impact.max(axis=1, initial=0)
            for query in best:
                query.take(ids, impact, highest)
        for number, query in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(query.ids), number)), pa.array(query.ids), pa.array(query.scores)],
                ["query", "id", "score"],
            )

    return postings.mapInArrow(search, "query long, id long, score long")


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    keep: int = 10,
    queries_per_pass: int = 1_000,
) -> DataFrame:
    """For each query its ``keep`` best documents: ``query_key``, ``rank``, ``key`` and ``score``.

    A document's score sums, over the query's terms with repeats, a weight that falls with
    the number of documents holding the term, times an impact that rises with its
    occurrences and falls with the document's length, all in whole numbers. Equal scores
    rank by ascending ``key``, a missing one last. ``key`` is a long.

    Null and empty documents never rank, and queries without a term that any document
    holds have no rows. Repeated documents and queries each count by themselves. Other
    columns are ignored.

    The queries are a set beside the documents: about ``queries_per_pass`` at a time are
    searched for in one pass over all documents, so that no task holds more of them.
    """
    spark = documents.sparkSession
    texts = documents.select(column(key).cast("long").alias("id"), column(text).alias("text"))
    asked = queries.select(column(query_key).alias("id"), column(query_text).cast("binary").alias("text"))
    passes = max(1, math.ceil(asked.count() / queries_per_pass))
    share = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    ranked = None
    for number in range(passes):
        part = _one_pass(spark, texts, asked.where(share == number), keep)
        ranked = part if ranked is None else ranked.union(part)
    return ranked.select(
        F.col("query_id").alias(query_key),
        "rank",
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(key),
        "score",
    )


def _one_pass(spark, texts: DataFrame, asked: DataFrame, keep: int) -> DataFrame:
    rows = asked.collect()
    wanted = [Counter(terms_of(bytes(r.text or b""))) for r in rows]
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*wanted)))}
    folder = new_work_dir(spark, "postings")
    write_table(_postings(texts, vocabulary), folder)
    postings = spark.read.parquet(folder)

    documents, total = postings.agg(F.count("*"), F.sum("length")).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    def weight(term: int) -> int:
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))

    scored = []
    for counts in wanted:
        terms = {vocabulary[t]: n for t, n in counts.items() if vocabulary[t] in holding}
        scored.append((list(terms), [n * weight(t) for t, n in terms.items()]))
    found = _rank(postings, scored, len(vocabulary), documents, total or 1, keep)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    names = spark.createDataFrame(
        [(n, r.id) for n, r in enumerate(rows)], f"query long, query_id {asked.schema['id'].dataType.simpleString()}"
    )
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= keep)
    return best.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score")
