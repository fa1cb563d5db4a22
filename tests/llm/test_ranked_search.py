import math
from collections import Counter

import pytest

from chronodim.llm import ranked_search
from chronodim.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches
from chronodim.llm.ranked_search import rank_documents, terms_of
from tests.helpers import assert_same, duck_rows, spark_rows


def brute_force(documents, queries, keep=10):
    """Every query scored against every document, in plain Python."""
    terms = [(key, Counter(terms_of((text or "").encode()))) for key, text in documents]
    terms = [(key, t) for key, t in terms if t]
    total = sum(t.total() for _, t in terms)
    holding = Counter(w for _, t in terms for w in t)
    found = []
    for name, text in queries:
        scored = []
        for key, counts in terms:
            norm = 25 + 75 * counts.total() * len(terms) // total
            score = 0
            for word, times in Counter(terms_of((text or "").encode())).items():
                if word in counts:
                    weight = math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holding[word] + 1)))
                    score += times * weight * (10**9 * counts[word] // (1000 * counts[word] + 8 * norm))
            if score > 0:
                scored.append((-score, key is None, key))
        for rank, (score, _, key) in enumerate(sorted(scored)[:keep], 1):
            found.append((name, rank, key, -score))
    return found


QUERIES = [
    (1, "The mill road, the MILL"), (2, None), (3, ""), (4, "unheard-of"), (5, "日本語 naïve x"), (1, "early glass"),
    (None, "stone stone lamp"), (7, " ".join(f"word{n}" for n in range(200)) + " seven quiet"),
]


@pytest.mark.parametrize("queries_per_pass", [1_000, 3])
def test_best_documents_match_brute_force(spark, odd_texts, documents, queries_per_pass, monkeypatch):
    monkeypatch.setattr(ranked_search, "_BLOCK_CELLS", 1)  # the smallest blocks
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    rows = list(enumerate(odd_texts))
    # Rows without an id, and copies that tie.
    more = [(None, "stone lamp"), (None, "stone lamp"), *((n, "seven quiet word1 word150") for n in range(300, 400))]
    table = documents.select("doc_id", "text", "size").unionByName(
        spark.createDataFrame([(*r, 0) for r in more], "doc_id long, text string, size long")
    )
    ranked = rank_documents(table, queries, queries_per_pass=queries_per_pass)
    assert_same(spark_rows(ranked), brute_force(rows + more, QUERIES))


def test_empty_tables(spark, documents, no_documents):
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert rank_documents(no_documents, queries).collect() == []
    assert rank_documents(documents, queries.where("false")).collect() == []


def test_benchmark_matches_sql(spark, small_dir, mid_dir):
    for base_dir in (small_dir, mid_dir):
        assert_same(spark_rows(benchmark_matches(spark, base_dir)), duck_rows(base_dir, BENCHMARK_MATCHES_SQL))
