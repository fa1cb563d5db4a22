"""Small tables with odd rows, invented for these tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone lamp green walks under seven often quiet mill road early glass".split()


def prose(seed: int, words: int) -> str:
    """Made-up text; equal seeds give equal text."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, repeats, near copies, several scripts and a long text."""
    long = prose(1, 30_000)
    return [
        None, "", " ", "\n\t ", "one", "one two", "One  two", "one\ttwo", prose(2, 50), prose(2, 50),
        prose(2, 50) + " end", prose(3, 400), prose(3, 400) + " mill", "  spaced   out \x0b text ",
        "naïve İstanbul ΣΑΣ 𝄞 日本語 の 文", "a▁b ▁ c▁▁d", "x" * 5_000, "the " * 2_000, long, long + " x",
    ]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts under ids from 0, with columns that clash with operators' own names."""
    rows = [
        (n, t, [None, "a", "b", "é"][n % 4], n, "x", "y", "z") for n, t in enumerate(odd_texts)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size long, `row` string, `Shard` string, `a.b` string"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
