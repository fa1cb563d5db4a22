import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from chronodim.llm.copies import mark_copies


def _expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        even = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(even.encode()).hexdigest()].append(key)
    return {(k, min(g), len(g), k == min(g), sha) for sha, g in groups.items() for k in g}


def _found(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_matches_grouping_by_text(documents, odd_texts):
    marked = mark_copies(documents)
    assert _found(marked) == _expected(enumerate(odd_texts))
    assert marked.columns[:7] == documents.columns


def test_a_filter_too_small_changes_no_result(spark):
    rows = [(n, f"text {n % 7_000}") for n in range(10_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(mark_copies(df, bits_per_row=1)) == _found(mark_copies(df)) == _expected(rows)


def test_repeated_rows_null_keys_and_empty_table(documents, no_documents):
    twice = mark_copies(documents.union(documents).where("doc_id = 4"))
    assert [(r.kept, r.group_size) for r in twice.collect()] == [(True, 2)] * 2
    unnamed = mark_copies(documents.where("doc_id IN (8, 9)").withColumn("doc_id", F.when(F.col("doc_id") == 9, 9)))
    assert {(r.doc_id, r.kept) for r in unnamed.collect()} == {(None, False), (9, True)}
    assert mark_copies(no_documents).collect() == []
