import math
import re

import pytest

from chronodim.llm.mixing import mix_sources, water_fill


def _filled(sizes, weights, epochs):
    """Targets by clamping and sharing again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(epochs * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: epochs * sizes[s] if s in full else left * weight[s] / free for s in names}
        above = {s for s in names if s not in full and target[s] > epochs * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 900, "d": 30, None: 40},
    {"a": 1, "b": 1, "c": 1_000},
    {"é": 7, "z": 0, "Z": 12},
    {"only": 9},
])
def test_water_level_matches_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in water_fill(df, (5, 2, 1), 3).collect()}
    assert found == pytest.approx(_filled(sizes, (5, 2, 1), 3))


def test_documents_fill_their_source_to_its_target(spark):
    rows = [(n, "w " * (n * 37 % 90 + 1), "abcdefg"[int(math.sqrt(n)) % 7] if n % 3 else "a") for n in range(5_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(df, (5, 2, 1), 3, seed=1).collect()
    assert len(mixed) == 5_000
    assert sorted(mixed) == sorted(mix_sources(df.repartition(5), (5, 2, 1), 3, seed=1).collect())
    for source in "abcdefg":
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 46
        assert {r.copies for r in own} <= {math.floor(own[0].target / own[0].source_size) + n for n in (0, 1)}


def test_odd_rows(documents, no_documents, odd_texts):
    mixed = mix_sources(documents.union(documents), (5, 2, 1), 3).collect()
    assert len(mixed) == 2 * len(odd_texts)
    for r in mixed:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 3
    assert mix_sources(no_documents, (5, 2, 1), 3).collect() == []
    assert {r.copies for r in mix_sources(documents.where("doc_id < 3"), (1,), 3).collect()} == {0}
