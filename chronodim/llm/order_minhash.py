"""Order MinHash fingerprints: signatures that follow the edit distance of texts.

Each group of words (k-mer) is numbered by its occurrence in the text, so that
repeats count. Hashing deals the numbered k-mers into bins; every bin selects its
smallest ones, puts them back into text order and hashes that tuple. Two texts
agree on a bin when they share its k-mers in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.rows import WHITE_SPACE, column, packed, unpacked

_BIN_BITS = 5
BINS = 1 << _BIN_BITS
# A hash's upper 33 bits and a position in the lower 31 share one number, which sorts fast.
_PLACE = (1 << 31) - 1
_STEPS = [1 << n for n in range(30, -1, -1)]


def _hash_part(packed_number: Column) -> Column:
    return F.shiftright(packed_number, 31)


def _with_place(digest: Column, place: Column) -> Column:
    return digest.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place)


def _bin(packed_number: Column) -> Column:
    return F.shiftright(packed_number, 64 - _BIN_BITS)


def _occurrence(numbers: Column, number: Column, at: Column) -> Column:
    """How many equal k-mers stand before ``at`` in sorted ``numbers``.

    Only a repeat searches for the start of its run, by ever smaller steps back.
    """
    def same(i: Column) -> Column:
        return _hash_part(F.get(numbers, i)) == _hash_part(number)

    start = F.aggregate(
        F.array(*map(F.lit, _STEPS)),
        at,
        lambda low, step: F.when((low >= step) & same(low - step), low - step).otherwise(low),
    )
    return F.when((at > 0) & same(at - 1), at - start).otherwise(F.lit(0))


def add_signature(
    df: DataFrame, text: str = "text", name: str = "signature", k: int = 3, picks: int = 2
) -> DataFrame:
    """``df`` with array ``name``: the signature of ``text``, one number a filled bin.

    K-mers are ``k`` words long; a shorter text is one k-mer. A text without words,
    or null, has an empty signature. Equal texts have equal signatures. Work and
    memory are a row's own, so repeated rows and hot keys need no care. An input
    column called ``name`` is replaced.
    """
    words = F.array_remove(F.split(F.coalesce(column(text), F.lit("")), WHITE_SPACE + "+"), "")
    hashed = packed(df, words=F.transform(words, lambda w: F.xxhash64(w)))
    grams = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - (k - 1), F.lit(1))),
        lambda w, i: F.xxhash64(w, *(F.get("words", i + n) for n in range(1, k))),
    )
    by_gram = F.sort_array(
        F.transform("grams", lambda g, i: _with_place(g, i.cast("long")))
    )
    numbered = F.sort_array(
        F.transform(
            "by_gram",
            lambda g, i: _with_place(
                F.xxhash64(_hash_part(g), _occurrence(F.col("by_gram"), g, i)),
                g.bitwiseAND(F.lit(_PLACE)),
            ),
        )
    )
    smallest = F.filter(
        "numbered",
        lambda g, i: (i < picks) | (_bin(F.get("numbered", i - picks)) != _bin(g)),
    )

    def tuple_hash(last: Column, i: Column) -> Column:
        near = F.slice("smallest", F.greatest(i - (picks - 2), F.lit(1)), F.least(i + 1, F.lit(picks)))
        own = F.filter(near, lambda g: _bin(g) == _bin(last))
        places = F.sort_array(F.transform(own, lambda g: g.bitwiseAND(F.lit(_PLACE)).cast("int")))
        digest = F.xxhash64(F.transform(places, lambda p: F.get("grams", p)))
        ends = (i == F.size("smallest") - 1) | (_bin(F.get("smallest", i + 1)) != _bin(last))
        tagged = F.shiftrightunsigned(digest, _BIN_BITS).bitwiseOR(
            F.shiftleft(_bin(last), 64 - _BIN_BITS)
        )
        return F.when(ends, tagged)

    signed = (
        hashed.withColumn("grams", grams)
        .withColumn("by_gram", by_gram)
        .withColumn("numbered", numbered)
        .withColumn("smallest", smallest)
        .withColumn(name, F.array_compact(F.transform("smallest", tuple_hash)))
    )
    return unpacked(signed, df.columns, name)


def likeness(left: Column, right: Column) -> Column:
    """Share of filled bins on which two signatures agree; 1 when both are empty."""
    bins = F.size(F.array_distinct(F.transform(F.concat(left, right), _bin)))
    agree = F.size(F.array_intersect(left, right))
    return F.when(bins == 0, 1.0).otherwise(agree / bins)


def as_text(signature: Column) -> Column:
    """The signature as 16 hexadecimal digits a number."""
    return F.lower(F.array_join(F.transform(signature, lambda n: F.lpad(F.hex(n), 16, "0")), ""))
