import hashlib

from pyspark.sql import functions as F

from chronodim.llm.neighbours import with_next
from chronodim.llm.order_minhash import BINS, add_signature, as_text, likeness

from tests.llm.conftest import prose


def _likeness(spark, pairs, **options):
    df = spark.createDataFrame(pairs, "a string, b string")
    both = add_signature(add_signature(df, "a", "x", **options), "b", "y", **options)
    return [r.n for r in both.select(likeness(F.col("x"), F.col("y")).alias("n")).collect()]


def test_likeness_follows_edits_and_order(spark):
    text = prose(5, 600).split()
    small, large = text[:], text[:]
    small[::40] = ["changed"] * 15
    large[200:400] = prose(6, 200).split()
    moved = text[300:] + text[:300]
    found = _likeness(spark, [(" ".join(text), " ".join(b)) for b in (text, small, large, prose(7, 600).split(), moved)])
    assert found[0] == 1 > found[1] > found[2] > found[3]
    assert found[4] < 0.9  # the same words in another order


def test_repeats_count(spark):
    assert _likeness(spark, [("a b c " * 3, "a b c " * 60), ("a b c", "a  b\tc")]) == [_likeness(spark, [("a b c " * 3, "a b c " * 60)])[0], 1.0]
    assert _likeness(spark, [("a b c " * 3, "a b c " * 60)])[0] < 0.5


def _occurrence_numbers(words, k):
    """Numbered k-mers of a text by counting."""
    seen, out = {}, []
    for n in range(max(1, len(words) - k + 1)):
        gram = tuple(words[n : n + k])
        out.append((gram, seen.get(gram, 0)))
        seen[gram] = seen.get(gram, 0) + 1
    return out


def test_filled_bins_never_exceed_numbered_kmers(documents, odd_texts):
    for r in add_signature(documents).collect():
        words = (r.text or "").split()
        kmers = _occurrence_numbers(words, 3) if words else []
        assert len(r.signature) <= min(BINS, len(kmers))
        assert bool(r.signature) == bool(kmers)
        assert len(kmers) < 300 or len(r.signature) == BINS


def test_text_form(documents, no_documents):
    rows = add_signature(documents).select("signature", as_text(F.col("signature")).alias("t")).collect()
    assert all(r.t == "".join(f"{n % 2**64:016x}" for n in r.signature) for r in rows)
    assert add_signature(no_documents).collect() == []


def test_next_row_in_descending_order(spark, documents, no_documents):
    ids = sorted(int(hashlib.md5(str(n).encode()).hexdigest()[:9], 16) for n in range(3_000))
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "id long").repartition(7)
    for rows_per_range in (5, 100, 10_000):
        found = {r.id: r.next and r.next.id for r in with_next(df, "id", ["id"], rows_per_range).collect()}
        assert found == dict(zip(ids[1:], ids)) | {ids[0]: ids[-1], None: None}
    assert with_next(no_documents, "doc_id", ["text"]).collect() == []
    assert with_next(documents.where("doc_id = 4"), "doc_id", ["text"]).first().next.text == "one"
