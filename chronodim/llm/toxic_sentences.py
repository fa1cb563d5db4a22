"""Toxicity by multiple-instance learning: document labels teach a scorer of sentences.

A document is toxic if one of its sentences is. Sentence probabilities are therefore
combined by noisy-or, and the error on document labels is passed down to sentences.
The trained scorer rates documents and points at the sentences responsible.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.llm.rows import column, packed, unpacked
from chronodim.session import cut_lineage

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
_MAX_KNOWN_WORDS = 100_000


def word_features(word: str) -> list[str]:
    """A word and its beginnings of 4 to 7 letters, which inflected forms share."""
    return [word[:n] + "*" for n in range(4, min(len(word), 8))] + [word]


@dataclass
class SentenceScorer:
    """Logistic sentence scores over ``weights`` of features, combined by noisy-or.

    ``bias`` is fixed, so a sentence is clean unless its features have earned weight.
    ``leak`` is the log-odds of a toxic label without a known feature. Sentences
    without known features count as clean, so long clean texts don't add up.
    """

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -4.0
    leak: float = -20.0

    def __post_init__(self) -> None:
        self._known: dict[str, frozenset[str]] = {}

    def features(self, word: str) -> frozenset[str]:
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= _MAX_KNOWN_WORDS:
                self._known.clear()
            found = self._known[word] = frozenset(f for f in word_features(word) if f in self.weights)
        return found

    def sentences(self, text: str) -> Iterator[tuple[int, int, frozenset[str]]]:
        """Start, end and known features of the sentences that have any."""
        lower = text.lower()
        if len(lower) != len(text):  # some letters grow, which would shift positions
            lower = "".join(c.lower()[0] for c in text)
        if not any(map(self.features, set(_WORD.findall(lower)))):
            return
        for sentence in _SENTENCE.finditer(lower):
            found = frozenset().union(*map(self.features, _WORD.findall(sentence[0])))
            if found:
                yield sentence.start(), sentence.end(), found

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and (start, end, probability) of suspicious sentences."""
        clean, rated = -np.logaddexp(0, self.leak), []
        for start, end, found in self.sentences(text):
            logit = self.bias + sum(self.weights[f] for f in found)
            clean -= np.logaddexp(0, logit)
            rated.append((start, end, float(1 / (1 + np.exp(-logit)))))
        return float(-np.expm1(clean)), rated


def train(bags: list[list[list[int]]], labels: np.ndarray, names: list[str], rounds: int = 400) -> SentenceScorer:
    """Fit a scorer to documents given as sentences of feature numbers, by gradient descent."""
    documents = np.array([d for d, bag in enumerate(bags) for _ in bag], np.int64)
    sentences = [s for bag in bags for s in bag]
    row = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences]).astype(np.int64)
    col = np.array([f for s in sentences for f in s], np.int64)
    k, n = len(names), len(labels)
    bias = SentenceScorer.bias
    at = np.append(np.zeros(k), -4.0)  # weights and leak
    mean, square = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, rounds + 1):
        logit = bias + np.bincount(row, at[col], len(sentences))
        # Minus the log-probability that a document is clean, and the loss's slope along it.
        evidence = np.bincount(documents, np.logaddexp(0, logit), n) + np.logaddexp(0, at[k])
        slope = np.where(labels == 1, -1 / np.maximum(np.expm1(evidence), 1e-9), 1.0) / n
        by_sentence = slope[documents] / (1 + np.exp(-logit))
        gradient = np.concatenate([
            np.bincount(col, by_sentence[row], k) + 1e-5 * (np.sign(at[:k]) + at[:k]),
            [(slope / (1 + np.exp(-at[k]))).sum()],
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        at -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    return SentenceScorer(dict(zip(names, at[:k].tolist())), bias, float(at[k]))


def _association(toxic: np.ndarray, total: np.ndarray, positives: int, rows: int) -> np.ndarray:
    """Log-likelihood ratio of features over-represented in toxic documents, else 0."""
    def fit(hits: np.ndarray, of: np.ndarray, rate: np.ndarray | float) -> np.ndarray:
        rate = np.clip(rate, 1e-12, 1 - 1e-12)
        return hits * np.log(rate) + (of - hits) * np.log1p(-rate)

    rest, others = positives - toxic, rows - total
    gain = fit(toxic, total, toxic / total) + fit(rest, others, rest / np.maximum(others, 1))
    gain -= fit(toxic, total, positives / rows) + fit(rest, others, positives / rows)
    return np.where(toxic / total > positives / rows, gain, 0.0)


def fit_scorer(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 10_000,
    min_association: float = 8.0,
) -> SentenceScorer:
    """A scorer trained on the texts of ``df`` that ``labels`` (key, label) names.

    At most about ``max_rows`` labelled rows are used, drawn by the hash of their key;
    this bounds what is broadcast and what reaches the driver. Of their words every one
    that toxic documents clearly prefer becomes a feature, however many there are.

    Null labels are left out. Equal texts count once, and as toxic if any of their labels
    says so. Without toxic or without clean rows the scorer finds every text clean.
    """
    known = labels.select(column(key).alias("id"), column(label).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IS NOT NULL"
    )
    share = max_rows / max(known.count(), max_rows)
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = df.select(column(key).alias("id"), F.coalesce(column(text), F.lit("")).alias("text"))
    sample = cut_lineage(
        texts.join(F.broadcast(drawn), "id").groupBy("text").agg(F.max("label").alias("label"))
    )
    counts = dict(sample.groupBy("label").count().collect())
    positives, rows = counts.get(1, 0), sum(counts.values())
    if positives in (0, rows):
        return SentenceScorer()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Counts of a few hundred texts at a time fit beside the executor's heap.
        for batch in (b[at : at + 300] for b in batches for at in range(0, len(b), 300)):
            total, toxic = Counter(), Counter()
            for body, mark in zip(batch["text"], batch["label"]):
                found = {f for w in set(_WORD.findall(body.lower())) for f in word_features(w)}
                total.update(found)
                if mark == 1:
                    toxic.update(found)
            yield pd.DataFrame({"feature": list(total), "total": list(total.values()),
                                "toxic": [toxic[f] for f in total]})

    frequent = (
        sample.mapInPandas(count, "feature string, total long, toxic long")
        .groupBy("feature")
        .agg(F.sum("total").alias("total"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 5")
    )

    @F.pandas_udf("double")
    def association(toxic: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(_association(toxic.to_numpy(float), total.to_numpy(float), positives, rows))

    names = [
        r.feature
        for r in frequent.withColumn("gain", association("toxic", "total"))
        .where(F.col("gain") >= min_association)
        .orderBy("feature")
        .collect()
    ]
    number = {name: n for n, name in enumerate(names)}
    finder = SentenceScorer(dict.fromkeys(names, 1.0))

    def bag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [
                [sorted(number[f] for f in found) for _, _, found in finder.sentences(body)]
                for body in batch["text"]
            ]
            yield pd.DataFrame({"bag": bags, "label": batch["label"]})

    seen = sample.mapInPandas(bag, "bag array<array<int>>, label int").collect()
    seen.sort(key=lambda r: (r.label, r.bag))  # the same sums in the same order each time
    return train([r.bag for r in seen], np.array([r.label for r in seen]), names)


def score_toxicity(df: DataFrame, scorer: SentenceScorer, text: str = "text") -> DataFrame:
    """Each row with ``toxicity`` (0 to 1) and ``suspicious``, the sentences that raise it.

    ``suspicious`` lists start, end (code points, exclusive) and probability of every
    sentence with a known feature. Null and empty texts have the score of a text
    without such sentences. Rows are independent, so repeats and hot keys don't
    matter. An empty table stays empty. Input columns named like a result are replaced.
    """

    @F.pandas_udf("toxicity double, suspicious array<struct<start: int, end: int, probability: double>>")
    def rate(texts: pd.Series) -> pd.DataFrame:
        scores = [scorer.score(t or "") for t in texts]
        return pd.DataFrame({
            "toxicity": [s for s, _ in scores],
            "suspicious": [[{"start": a, "end": b, "probability": p} for a, b, p in found] for _, found in scores],
        })

    rated = packed(df, rated=rate(column(text))).select("row", "rated.*")
    return unpacked(rated, df.columns, "toxicity", "suspicious")
