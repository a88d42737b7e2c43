"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their first letters, as 32-bit hashes. Besides a
weight for each term the machine learns a short vector for each, whose products score
pairs of terms: an insult next to the mention of a group may count for more, or a
quoted one for less, than the two alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.licenses import WORD_BYTES
from paddock.llm.rows import flat_map

#: Lengths in bytes of the word beginnings that count as terms, for words that take endings.
BEGINNINGS = (4, 5, 6)
#: Standard errors by which the shares of a telling term differ between the classes.
LEAST_DIFFERENCE = 4.5
#: Share and number of each class's texts that the terms of pairs occur in.
PAIR_SHARE, PAIR_TEXTS = 0.01, 30
#: How much the correlation of a telling pair differs between the classes.
LEAST_ATTRACTION = 0.5
COLUMNS_AT_ONCE = 512
#: Texts of a class with so many smallest term hashes in common are taken for copies.
COPY_HASHES = 4
FACTORS, STEPS, STEP_SIZE, SHRINKAGE = 4, 400, 0.05, 1e-4


def hashed_terms(text: str | None) -> set[int]:
    words = set((text or "").lower().encode("utf-8", "surrogatepass").translate(WORD_BYTES).split())
    terms = set(map(zlib.crc32, words))
    for length in BEGINNINGS:
        terms.update(map(zlib.crc32, {word[:length] + b"*" for word in words if len(word) > length}))
    return terms


@dataclass(frozen=True)
class FactorizationMachine:
    """Logistic regression on terms and on pairs of terms."""

    positions: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        known = [self.positions[term] for term in hashed_terms(text) if term in self.positions]
        logit = self.bias
        if known:
            vectors = self.factors[sorted(known)]
            logit += self.weights[sorted(known)].sum() + 0.5 * ((vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum())
        return 1 / (1 + math.exp(-min(max(logit, -30.0), 30.0)))


def share_differences(presence: np.ndarray, labels: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """By how many standard errors the shares of texts with each term differ between the classes."""
    shares = presence / totals[:, None]
    pooled = presence.sum(axis=0) / totals.sum()
    return (shares[1] - shares[0]) / np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / totals).sum())


def correlations(a: np.ndarray, b: np.ndarray, share_a: np.ndarray, share_b: np.ndarray) -> np.ndarray:
    """Of every term of ``a`` with every term of ``b``, over the same texts."""
    together = a.T.astype(np.float32) @ b.astype(np.float32) / len(a)
    spread = np.outer(share_a * (1 - share_a), share_b * (1 - share_b))
    return (together - np.outer(share_a, share_b)) / np.sqrt(np.maximum(spread, 1e-9))


def telling_terms(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms that say something about the class alone, or in a pair with another term.

    A pair tells the classes apart where its terms seek each other in one class and not in the other, even
    if each of them is as frequent in both. A pair in which one term is rare in a class shows in that term's own shares.
    """
    every, place = np.unique(np.concatenate(terms), return_inverse=True)
    place = place.astype(np.int32)
    text = np.repeat(np.arange(len(terms), dtype=np.int32), [len(row) for row in terms])
    totals = np.bincount(labels, minlength=2)
    presence = np.stack([np.bincount(place[labels[text] == label], minlength=len(every)) for label in (0, 1)])
    telling = np.abs(share_differences(presence, labels, totals)) >= LEAST_DIFFERENCE

    frequent = np.flatnonzero((presence >= np.maximum(PAIR_SHARE * totals, PAIR_TEXTS)[:, None]).all(axis=0))
    column = np.full(len(every), -1, np.int32)
    column[frequent] = np.arange(len(frequent))
    kept = column[place] >= 0
    # one byte for each text and term; only a few columns at a time become numbers to multiply
    holds = np.zeros((len(terms), len(frequent)), bool)
    holds[text[kept], column[place[kept]]] = True
    classes = [(holds[labels == label], presence[label, frequent] / totals[label]) for label in (0, 1)]
    parts = [slice(start, start + COLUMNS_AT_ONCE) for start in range(0, len(frequent), COLUMNS_AT_ONCE)]
    for n, part in enumerate(parts):
        for other in parts[n:]:
            attraction = [correlations(own[:, part], own[:, other], share[part], share[other]) for own, share in classes]
            found = np.abs(attraction[1] - attraction[0]) >= LEAST_ATTRACTION
            telling[frequent[part]] |= found.any(axis=1)
            telling[frequent[other]] |= found.any(axis=0)
    return every[telling]


def fit(terms: list[np.ndarray], labels: np.ndarray, share: float) -> FactorizationMachine:
    """Train on the terms of some texts; ``share`` is the share of label 1 among all texts.

    With texts of one class only, every score is that class's share, kept off 0 and 1.
    """
    share = min(max(share, 0.001), 0.999)
    if len(set(labels.tolist())) < 2:
        return FactorizationMachine({}, math.log(share / (1 - share)), np.zeros(0), np.zeros((0, FACTORS)))
    kept = telling_terms(terms, labels)
    x = np.zeros((len(terms), len(kept)), np.float32)
    for row, own in zip(x, terms, strict=True):
        row[np.searchsorted(kept, np.intersect1d(own, kept))] = 1
    # the sample holds more of the rare class; each class weighs what it does among all texts
    importance = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))[:, None].astype(np.float32)
    random = np.random.default_rng(0)
    parameters = [np.zeros((1, 1)), np.zeros((len(kept), 1)), random.normal(0, 0.01, (len(kept), FACTORS))]
    parameters = [p.astype(np.float32) for p in parameters]
    means = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, STEPS + 1):
        bias, weights, factors = parameters
        sums = x @ factors
        pairs = 0.5 * ((sums**2).sum(axis=1, keepdims=True) - x @ (factors**2).sum(axis=1, keepdims=True))
        logits = np.clip(bias + x @ weights + pairs, -30, 30)
        slope = importance * (1 / (1 + np.exp(-logits)) - labels[:, None]) / len(x)
        present = x.T @ slope
        gradients = (
            slope.sum(keepdims=True),
            present + SHRINKAGE * weights / len(kept),
            x.T @ (slope * sums) - present * factors + SHRINKAGE * factors,
        )
        for parameter, gradient, (mean, square) in zip(parameters, gradients, means, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            parameter -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    bias, weights, factors = (p.astype(np.float64) for p in parameters)
    return FactorizationMachine({int(t): n for n, t in enumerate(kept)}, float(bias[0, 0]), weights[:, 0], factors)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept for measuring: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> FactorizationMachine:
    """A machine trained on at most ``max_rows`` labelled documents that are not held out, half of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows
    without an id or a label are ignored; of repeated labels the higher one counts.
    """
    usable = (
        labels.where(F.col("doc_id").isNotNull() & ~held_out() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [
        usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2)
        for label in (0, 1)
    ]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def terms(text: str | None, toxic: int) -> list[tuple]:
        return [(toxic, np.fromiter(hashed_terms(text), np.uint32).tobytes())]

    schema = pa.schema({"toxic": pa.int32(), "terms": pa.binary()})
    sample = flat_map(rows.select("text", "toxic"), lambda: terms, schema).toPandas()
    # near copies share their smallest hashes; they count once, or all their words would seem telling
    distinct = {}
    for label, row in zip(sample["toxic"], sample["terms"], strict=True):
        own = np.sort(np.frombuffer(row, np.uint32))
        distinct[int(label), *own[:COPY_HASHES].tolist()] = own
    ordered = sorted(distinct)
    return fit([distinct[key] for key in ordered], np.array([key[0] for key in ordered], np.int64), share)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row of ``docs``.

    Only the text counts. Null, empty and very long texts are scored like any other;
    repeated rows get the same score.
    """

    def prepare() -> Callable[[int | None, str | None], Iterable[tuple]]:
        return lambda doc_id, text: [(doc_id, model.score(text))]

    schema = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})
    return flat_map(docs.select("doc_id", "text"), prepare, schema)
