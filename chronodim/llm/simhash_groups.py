"""Near duplicates by SimHash, compared bit by bit for many documents at once.

Fingerprints that differ in few bits agree on some whole blocks of bits, so equal
blocks bring candidates together. There the fingerprints are stored as bit planes:
one word holds the same bit of 64 documents. Distances to 64 others grow together
in carry-save counters, and a word is abandoned once all its distances are too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.llm.components import smallest_reachable
from chronodim.llm.rows import column
from chronodim.session import cut_lineage

BITS = 64
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of ``text``: bit by bit the majority of its shingles' XXH64 hashes.

    A to Z count as lower case. A text shorter than ``shingle`` words is one shingle;
    one without words, or null, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[n:] for n in range(shingle)))) if total > 1 else iter(
        [b" ".join(words)]
    )
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), ">u8", total)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of ``prints``: row b holds bit b of 64 documents in every word."""
    words = -(-len(prints) // BITS) + 1  # one word more, from which shifts borrow
    bits = np.zeros((words * BITS, BITS), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _within(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lanes of word pairs (a, b) with at most ``radius`` differing bits: (a, b, lanes)."""
    digits = radius.bit_length()
    spare = (1 << digits) - 1 - radius  # counters start here, so that they overflow beyond radius
    counters = [np.full(len(a), _ALL if spare >> d & 1 else 0, np.uint64) for d in range(digits)]
    over = np.zeros(len(a), np.uint64)
    for plane in range(BITS):
        carry = left[plane, a] ^ right[plane, b]
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        over |= carry
        if plane % 8 == 7:
            near = over != _ALL
            if not near.all():
                a, b, over = a[near], b[near], over[near]
                counters = [c[near] for c in counters]
            if not len(a):
                break
    return a, b, ~over


def _unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of ``i`` and ``j`` in ``root``, which names a member for each."""
    while len(i):
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        i, j = i[apart], j[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def near_groups(prints: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each of ``prints`` the index of a member of its group of near ones.

    Row i is compared at least with the rows after it and before ``ends[i]``. All
    that agree within ``radius`` bits are linked, directly or by others.
    """
    root = np.arange(len(prints))
    left = _planes(prints)
    first = np.arange(left.shape[1] - 1)
    last_row = np.minimum((first + 1) * BITS, len(prints)) - 1
    span = (ends[last_row] - 1) // BITS - first + 1
    a = np.repeat(first, span)
    b = a + np.arange(len(a)) - np.repeat(np.cumsum(span) - span, span)
    # Shifted by r lanes, word b meets word a in the pairs (i, i + 64 (b - a) + r).
    for r in range(BITS):
        right = left
        if r:
            right = left >> np.uint64(r)
            right[:, :-1] |= left[:, 1:] << np.uint64(BITS - r)
        x, y, lanes = _within(left, right, a, b, radius)
        at = np.flatnonzero(np.unpackbits(lanes.view(np.uint8), bitorder="little"))
        i = x[at // BITS] * BITS + at % BITS
        j = y[at // BITS] * BITS + at % BITS + r
        real = (j < len(prints)) & (i < j)
        _unite(root, i[real], j[real])
    return root


def _block_masks(radius: int) -> list[int]:
    """Masks of two blocks out of ``radius`` + 2: near fingerprints agree under one of them."""
    blocks = radius + 2
    cuts = [BITS * n // blocks for n in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(parts, 2)]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def near_links(prints: DataFrame, radius: int = 3, cell_rows: int = 8_192) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``radius`` bits.

    Links of one cell form a forest, so there are no more than its rows. Candidates
    with equal blocks meet in one cell; where more than ``cell_rows`` do, they are
    dealt into parts, and every two parts meet in a cell.
    """
    keys = F.array(
        *(
            F.struct(F.lit(n).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("block"))
            for n, m in enumerate(_block_masks(radius))
        )
    )
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    crowds = keyed.groupBy("mask", "block").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / cell_rows)
    met = keyed.join(crowds, ["mask", "block"]).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), parts)
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    cells = met.select("mask", "block", "part", "fingerprint", other.alias("other")).select(
        F.xxhash64("mask", "block", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        "fingerprint",
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame({"cell": [], "fingerprint": []}, dtype=np.int64)
        for batch in batches:
            batch = pd.concat([waiting, batch])
            whole = batch["cell"] != batch["cell"].iloc[-1]
            waiting = batch[~whole]
            yield _links(batch[whole], radius)
        yield _links(waiting, radius)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(link, "a long, b long")


def _links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links within the cells of ``rows``, which come sorted by cell."""
    if not len(rows):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    prints, cells = rows["fingerprint"].to_numpy(), rows["cell"].to_numpy()
    root = near_groups(prints.astype(">i8"), _ends(cells), radius)
    led = root != np.arange(len(root))
    return pd.DataFrame({"a": prints[led], "b": prints[root[led]]})


def _ends(cells: np.ndarray) -> np.ndarray:
    """For each row the index after the last row of its cell."""
    last = np.flatnonzero(np.append(cells[1:] != cells[:-1], True)) + 1
    return np.repeat(last, np.diff(last, prepend=0))


def group_near_copies(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """One row (``key``, fingerprint, component_id) for each row of ``df``.

    Texts are linked when their fingerprints differ in at most ``radius`` bits; the
    smallest ``key`` reachable over links names the group. Equal fingerprints are
    compared once, however many rows have them.

    Null texts are empty, have fingerprint zero and are linked like any other. Null
    keys name a group only if it has no other. Repeated rows share a group. An empty
    table stays empty. Other columns of ``df`` are not read.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t, shingle) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    rows = cut_lineage(
        df.select(column(key).alias("id"), prints_of(column(text)).alias("fingerprint"))
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = smallest_reachable(near_links(distinct, radius))
    led = distinct.join(roots, distinct["fingerprint"] == roots["a"], "left").select(
        "fingerprint", "first", F.coalesce("b", "fingerprint").alias("root")
    )
    names = led.groupBy("root").agg(F.min("first").alias("component_id"))
    named = led.join(names, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(key), "fingerprint", "component_id"
    )
