"""The insults are invented words, and all texts are made up for the tests."""

import itertools
import random

from chronodim.llm.toxic_sentences import fit_scorer, score_toxicity

from tests.llm.conftest import prose


def _corpus(spark, size):
    pick, rows = random.Random(3), []
    for n in range(size):
        sentences = [prose(n * 50 + s, pick.randint(3, 12)) for s in range(pick.randint(1, 20))]
        toxic = int(pick.random() < 0.3)
        if toxic:
            at = pick.randrange(len(sentences))
            sentences[at] += f" you {pick.choice(['Snorgler', 'snorgling', 'blatfink'])}"
        rows.append((n, ".\n".join(sentences), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents_and_their_sentences(spark):
    corpus = _corpus(spark, 600)
    scorer = fit_scorer(corpus, corpus.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    for r in score_toxicity(corpus.where("doc_id % 3 = 0"), scorer).collect():
        assert (r.toxicity >= 0.5) == bool(r.toxic)
        if r.toxic:
            worst = max(r.suspicious, key=lambda s: s.probability)
            assert any(w in r.text[worst.start : worst.end].lower() for w in ("snorgl", "blatfink"))


def test_odd_rows(spark, documents, no_documents):
    corpus = _corpus(spark, 200)
    scorer = fit_scorer(corpus.union(corpus), corpus.select("doc_id", "toxic"))
    scores = score_toxicity(documents, scorer)
    assert scores.columns == documents.columns + ["toxicity", "suspicious"]
    assert all(0 <= r.toxicity < 0.3 for r in scores.collect())
    assert score_toxicity(no_documents, scorer).collect() == []
    letters = spark.createDataFrame([("İİİ. You snorgler",)], "text string")
    found = score_toxicity(letters, scorer).first().suspicious
    assert any("snorgler" in "İİİ. You snorgler"[s.start : s.end] for s in found)


def test_without_both_labels_all_is_clean(spark, documents, no_documents):
    labels = spark.createDataFrame([(3, 0), (4, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        scores = score_toxicity(documents, fit_scorer(documents, known)).collect()
        assert max(r.toxicity for r in scores) < 0.01
    fit_scorer(no_documents, labels)


def test_every_one_of_many_insults_is_learned(spark):
    insults = ["".join(p) for p in itertools.product(["zor", "vik", "quu", "jeb", "wux"], repeat=4)][:500]
    rows = [(f"{prose(n, 8)} you {insults[n % 500]}", 1) for n in range(4_000)]
    rows += [(prose(10_000 + n, 9), 0) for n in range(12_000)]
    corpus = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, toxic int")
    scorer = fit_scorer(corpus, corpus, max_rows=20_000)
    assert all(scorer.score(f"{prose(n, 8)} you {word}")[0] >= 0.3 for n, word in enumerate(insults))
    assert all(scorer.score(prose(50_000 + n, 9))[0] < 0.3 for n in range(500))


def test_clashing_labels_and_partitions_do_not_change_scores(spark):
    corpus = _corpus(spark, 200).unionByName(_corpus(spark, 200).where("doc_id % 7 = 0").selectExpr("doc_id + 1000 AS doc_id", "text", "1 - toxic AS toxic"))
    texts = [r.text for r in corpus.limit(30).collect()]
    scorers = [fit_scorer(rows, rows) for rows in (corpus.repartition(n) for n in (1, 3, 7))]
    assert len({tuple(round(scorer.score(t)[0], 9) for t in texts) for scorer in scorers}) == 1
