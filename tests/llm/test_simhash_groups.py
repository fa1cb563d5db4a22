import numpy as np
import xxhash

from chronodim.llm.components import smallest_reachable
from chronodim.llm.simhash_groups import fingerprint, group_near_copies, near_groups, near_links


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius=3):
    """Smallest index reachable over links, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(n) for n in range(len(prints))]


def _crowd(size, seed):
    """Fingerprints of which many lie within a few bits of each other."""
    pick = np.random.default_rng(seed)
    centres = [int(c) for c in pick.integers(0, 2**63, 40)]
    out = []
    for _ in range(size):
        value = centres[pick.integers(40)]
        for bit in pick.integers(0, 64, pick.integers(0, 7)):
            value ^= 1 << int(bit)
        out.append(value)
    return list(dict.fromkeys(out))


def test_fingerprint_matches_a_count_of_bits(odd_texts):
    for text in odd_texts[:-2]:
        assert fingerprint(text) == _plain_fingerprint(text)


def test_bit_planes_link_what_comparing_all_pairs_links():
    for size in (1, 2, 63, 64, 65, 300):
        for radius in (0, 1, 2, 3, 4):
            prints = _crowd(size, size)
            values = np.array(prints, np.uint64)
            root = near_groups(values.view(np.int64).astype(">i8"), np.full(len(prints), len(prints)), radius)
            assert root.tolist() == _components(prints, radius)


def test_links_join_the_same_components_however_cells_are_cut(spark):
    prints = _crowd(700, 7)
    signed = [int(p) for p in np.array(prints, np.uint64).view(np.int64)]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    names = _components(prints)
    groups = {}
    for value, name in zip(signed, names):
        groups.setdefault(name, []).append(value)
    expected = {value: min(g) for g in groups.values() for value in g if value != min(g)}
    for cell_rows in (3, 10_000):
        links = near_links(table, cell_rows=cell_rows)
        assert dict(smallest_reachable(links).collect()) == expected


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 500).selectExpr("id AS a", "id - 1 AS b")
    assert dict(smallest_reachable(links).collect()) == {n: 0 for n in range(1, 500)}


def test_documents(documents, no_documents, odd_texts):
    rows = sorted(group_near_copies(documents.union(documents)).distinct().collect())
    prints = [fingerprint(t) for t in odd_texts]
    assert [r.doc_id for r in rows] == list(range(len(odd_texts)))
    assert [r.fingerprint % 2**64 for r in rows] == prints
    assert [r.component_id for r in rows] == _components(prints)
    assert group_near_copies(no_documents).collect() == []
