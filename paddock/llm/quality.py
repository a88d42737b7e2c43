"""Document quality by co-training two views.

One classifier sees only the text's content, the other only its metadata: source,
language, length and layout. Both start from the labelled documents. In each round each
view labels those unlabelled documents that it is sure of, and the other view learns
from them. At the end both scores are calibrated on labelled documents set aside and
combined.

All unlabelled documents take part, however many there are. Their features are stored once; each
step of the fit is a pass over them that adds up slopes and curvatures, so the driver
only ever holds sums.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paddock.llm.rows import flat_map
from paddock.llm.toxicity import held_out
from paddock.session import checkpoint_root

#: A view labels documents for the other one above this certainty.
SURE = 0.99
ROUNDS, STEPS, SHRINKAGE = 3, 30, 1e-2
#: Steps of a fit in one round; each starts from the last round's result.
STEPS_PER_ROUND, SETTLED = 6, 1e-2
SOURCE_GROUPS, LANGUAGE_GROUPS = 32, 8
#: Shorter lines say little about repetition or shouting.
MIN_LINE_WORDS = 5
SYMBOLS = re.compile(r"[^\w\s]{2,}|(?<!\S)[^\w\s](?!\S)")


def content_features(text: str | None) -> list[float]:
    """The worst line's share of repeated, upper-case and symbol-laden words, and shares over the whole text."""
    worst, words, distinct, letters = [0.0, 0.0, 0.0], 0, set(), 0
    lines = (text or "").split("\n")
    for line in lines:
        own = line.split()
        words += len(own)
        letters += sum(map(len, own))
        distinct.update(own)
        if len(own) >= MIN_LINE_WORDS:
            repeated = sum(a == b for a, b in zip(own, own[1:], strict=False))
            shouted = sum(len(word) > 1 and word.isupper() for word in own)
            shares = (repeated, shouted, len(SYMBOLS.findall(line)))
            worst = [max(a, b / len(own)) for a, b in zip(worst, shares, strict=True)]
    n = max(words, 1)
    return [*worst, letters / n / 10, len(distinct) / n, len(set(lines)) / len(lines), math.log1p(words) / 10]


def metadata_features(source: str | None, lang: str | None, text: str | None) -> list[float]:
    """Source and language as groups, and the text's length and layout."""
    row = [0.0] * (SOURCE_GROUPS + LANGUAGE_GROUPS)
    row[zlib.crc32((source or "").encode()) % SOURCE_GROUPS] = 1
    row[SOURCE_GROUPS + zlib.crc32((lang or "").encode()) % LANGUAGE_GROUPS] = 1
    size, lines = len(text or ""), (text or "").count("\n") + 1
    return [*row, math.log1p(size) / 10, math.log(lines) / 10, math.log1p(size / lines) / 10]


@dataclass(frozen=True)
class LogisticModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        scaled = (x - self.centre) / self.spread
        return np.clip(self.weights[0] + scaled @ self.weights[1:], -30, 30)


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit))


def slopes(model: LogisticModel, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log-likelihood of labels ``y``, added up over the rows."""
    design = np.column_stack([np.ones(len(x)), (x - model.centre) / model.spread])
    p = probability(np.clip(design @ model.weights, -30, 30))
    return design.T @ (y - p), design.T @ (design * (p * (1 - p) + 1e-6)[:, None])


def newton_step(model: LogisticModel, slope: np.ndarray, curve: np.ndarray, rows: float) -> tuple[LogisticModel, float]:
    """The model moved to the best weights for these sums over ``rows`` rows, and the largest change."""
    shrink = np.full(len(model.weights), SHRINKAGE * rows)
    shrink[0] = 1e-3
    change = np.linalg.solve(curve + np.diag(shrink), slope - shrink * model.weights)
    largest = float(np.abs(change).max())
    return replace(model, weights=model.weights + change * min(1.0, 5 / (largest + 1e-12))), largest


def fit_logistic(x: np.ndarray, y: np.ndarray) -> LogisticModel:
    """Regularised logistic regression by Newton steps."""
    model = LogisticModel(x.mean(axis=0), x.std(axis=0) + 1e-6, np.zeros(x.shape[1] + 1))
    for _ in range(STEPS):
        model, change = newton_step(model, *slopes(model, x, y), len(x))
        if change < 1e-6:
            break
    return model


@dataclass(frozen=True)
class QualityModel:
    content: LogisticModel
    metadata: LogisticModel
    combined: LogisticModel

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the content view, the metadata view and both."""
        views = np.column_stack([self.content.logit(content), self.metadata.logit(metadata)])
        return probability(views[:, 0]), probability(views[:, 1]), probability(self.combined.logit(views))


#: Labels lent by one view to the other: slope, curvature and number of documents, for each learning view.
Sums = list[tuple[np.ndarray, np.ndarray, float]]


def lent_slopes(teachers: list[LogisticModel], models: list[LogisticModel], views: tuple[np.ndarray, ...]) -> Sums:
    """What each view learns from those unlabelled documents that the other view's teacher is sure of."""
    sums = []
    for n, model in enumerate(models):
        p = probability(teachers[1 - n].logit(views[1 - n]))
        sure = (p >= SURE) | (p <= 1 - SURE)
        sums.append((*slopes(model, views[n][sure], (p[sure] >= 0.5).astype(float)), float(sure.sum())))
    return sums


def co_train(
    views: tuple[np.ndarray, ...], labels: np.ndarray, lent: Callable[[list[LogisticModel], list[LogisticModel]], Sums]
) -> QualityModel:
    """A model from labelled documents and from ``lent(teachers, models)``, the sums over all unlabelled ones.

    ``views`` have a row for each labelled document, ``labels`` are 1 or 0. Lent labels weigh at most as much as
    given ones together. With fewer than two documents of each class, every score is the share of good ones, or 0.5.
    """
    if min(np.bincount(labels, minlength=2)) < 2:
        share = min(max(labels.mean(), 0.001), 0.999) if len(labels) else 0.5
        plain = [LogisticModel(np.zeros(n), np.ones(n), np.zeros(n + 1)) for n in (*(view.shape[1] for view in views), 2)]
        for model in plain:
            model.weights[0] = math.log(share / (1 - share))
        return QualityModel(*plain)
    # every fourth document of each class is set aside
    order = np.argsort(labels, kind="stable")
    aside, taught = order[::4], np.delete(order, np.s_[::4])
    models = [fit_logistic(view[taught], labels[taught]) for view in views]
    for _ in range(ROUNDS):
        teachers = models
        for _ in range(STEPS_PER_ROUND):
            moved = []
            for view, model, (slope, curve, rows) in zip(views, models, lent(teachers, models), strict=True):
                weight = min(1.0, len(taught) / max(rows, 1.0))
                own = slopes(model, view[taught], labels[taught])
                moved.append(newton_step(model, own[0] + weight * slope, own[1] + weight * curve, len(taught) + weight * rows))
            models = [model for model, _ in moved]
            if max(change for _, change in moved) < SETTLED:
                break
    logits = np.column_stack([model.logit(view[aside]) for model, view in zip(models, views, strict=True)])
    return QualityModel(*models, fit_logistic(logits, labels[aside]))


FEATURES = pa.schema({"doc_id": pa.int64(), "content": pa.list_(pa.float64()), "metadata": pa.list_(pa.float64())})


def view_features(docs: DataFrame) -> DataFrame:
    def prepare() -> Callable[..., Iterable[tuple]]:
        return lambda doc_id, text, lang, source: [
            (doc_id, content_features(text), metadata_features(source, lang, text))
        ]

    return flat_map(docs.select("doc_id", "text", "lang", "source"), prepare, FEATURES)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sums_over(features: DataFrame, widths: tuple[int, int]) -> Callable[[list[LogisticModel], list[LogisticModel]], Sums]:
    """:func:`lent_slopes` over all rows of ``features``, added up by Spark."""
    schema = pa.schema({"place": pa.int32(), "total": pa.float64()})
    sizes = [width + 1 for width in widths]

    def lent(teachers: list[LogisticModel], models: list[LogisticModel]) -> Sums:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sum(size + size * size + 1 for size in sizes))
            for batch in batches:
                views = tuple(as_matrix(batch.column(n), width) for n, width in enumerate(widths))
                total += np.concatenate([np.ravel(part) for sums in lent_slopes(teachers, models, views) for part in sums])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], schema=schema)

        rows = features.mapInArrow(add_up, from_arrow_schema(schema)).groupBy("place").agg(F.sum("total").alias("total"))
        total = np.zeros(sum(size + size * size + 1 for size in sizes))
        for place, value in rows.collect():
            total[place] = value
        sums, start = [], 0
        for size in sizes:
            slope, curve, count = np.split(total[start : start + size + size * size + 1], [size, size + size * size])
            sums.append((slope, curve.reshape(size, size), float(count[0])))
            start += size + size * size + 1
        return sums

    return lent


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000) -> QualityModel:
    """A model from at most ``max_labelled`` labelled and all unlabelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). Rows without an id or a label
    are ignored; of repeated labels the lower one counts. See :func:`co_train` for too few labels. The features
    of unlabelled documents are kept in the session's checkpoint folder.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    usable = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = docs.select("doc_id").join(usable, "doc_id").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = view_features(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")).join(F.broadcast(chosen), "doc_id")
    known = sample.dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    widths = len(content_features("")), len(metadata_features("", "", ""))
    views = tuple(
        np.array(known[name].to_list(), np.float64).reshape(-1, width) for name, width in zip(("content", "metadata"), widths, strict=True)
    )
    # features first, so that no text is shuffled to tell labelled documents apart
    unlabelled = view_features(docs.where(F.col("doc_id").isNotNull() & ~held_out())).join(usable, "doc_id", "left_anti")
    stored = f"{checkpoint_root(docs.sparkSession)}/quality-features-{uuid.uuid4().hex}"
    unlabelled.select("content", "metadata").write.parquet(stored)
    features = docs.sparkSession.read.parquet(stored)
    return co_train(views, known["quality"].to_numpy(np.int64), sums_over(features, widths))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``content_score``, ``metadata_score`` and their calibrated ``score`` (higher: better).

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. Null
    and empty texts and missing metadata are scored like any other; each row is scored.
    """

    def prepare() -> Callable[..., Iterable[tuple]]:
        def score(doc_id: int | None, text: str | None, lang: str | None, source: str | None) -> list[tuple]:
            views = np.array([content_features(text)]), np.array([metadata_features(source, lang, text)])
            return [(doc_id, *(float(x[0]) for x in model.scores(*views)))]

        return score

    schema = pa.schema({"doc_id": pa.int64(), **dict.fromkeys(("content_score", "metadata_score", "score"), pa.float64())})
    return flat_map(docs.select("doc_id", "text", "lang", "source"), prepare, schema)
