import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronodim.llm import token_counts
from chronodim.llm.queries import document_token_counts
from chronodim.llm.token_counts import TokenCounter, count_tokens, cuts_into_words

FOLDER = os.environ["TOKENIZER_DIR"]
PATH = os.path.join(FOLDER, "byte_bpe_50k.json")

# Made-up texts around the places where words are cut.
TRICKY = [
    "it's 'll they'll  two   spaces .. a,b;c\n\n d\n e", "x<|endoftext|>y <|endoftext|>", "tab\t a  b  c",
    "ends in space ", " \n ", "日本語 の 文, naïve!? 𝄞 é x", "1,000.50 (a) [b] don't. 'tis", "a " * 50 + "  b",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def _expected(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_the_library(documents, no_documents, tokenizer):
    texts = {r.doc_id: r.text for r in documents.collect()}
    counted = count_tokens(documents, PATH)
    assert counted.columns == [c for c in documents.columns if c != "text"] + ["n_bytes", "n_tokens"]
    rows = counted.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_tokens == _expected(tokenizer, texts[r.doc_id])
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
    assert count_tokens(no_documents, PATH).collect() == []


def test_words_are_counted_as_in_their_text(tokenizer):
    assert TokenCounter(open(PATH, "rb").read(), max_words=3).count(TRICKY) == [_expected(tokenizer, t) for t in TRICKY]
    other = os.path.join(FOLDER, "word_bpe_49k.json")
    assert cuts_into_words(tokenizer) and not cuts_into_words(Tokenizer.from_file(other))
    assert TokenCounter(open(other, "rb").read()).count(TRICKY) == [
        _expected(Tokenizer.from_file(other), t) for t in TRICKY
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_only_distinct_misses_are_encoded(spark, tmp_path, monkeypatch, tokenizer, max_broadcast_rows):
    encode, sent = token_counts._encoded, []

    def spy(texts, file):
        sent.append(sorted(r.text for r in texts.collect()))
        return encode(texts, file)

    monkeypatch.setattr(token_counts, "_encoded", spy)
    first = spark.createDataFrame([("a b",)] * 50 + [("c",), (None,)], "text string").repartition(4)
    second = spark.createDataFrame([("c",), ("new text",), ("new text",)], "text string")
    cache = str(tmp_path)
    for rows in (first, second):
        counted = count_tokens(rows, PATH, cache, max_broadcast_rows=max_broadcast_rows)
        expected = Counter(_expected(tokenizer, r.text) for r in rows.collect())
        assert Counter(r.n_tokens for r in counted.collect()) == expected
    assert sent == [["", "a b", "c"], ["new text"]]
    # Another tokenizer finds no count of this one.
    count_tokens(second, os.path.join(FOLDER, "word_bpe_49k.json"), cache)
    assert sent[-1] == ["c", "new text"]


def test_documents_over_the_context(spark, small_dir, tokenizer):
    rows = document_token_counts(spark, small_dir)
    texts = spark.read.parquet(f"{small_dir}/documents.parquet")
    together = rows.join(texts, "doc_id").select("text", "n_tokens", "over_limit").collect()
    assert len(together) == texts.count()
    assert all((r.n_tokens, r.over_limit) == (n := _expected(tokenizer, r.text), n > 1024) for r in together)
    assert rows.where(F.col("over_limit")).count() > 0
