"""Whitening against whole-number arithmetic over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.llm import queries, whitening

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, whitened STRING, deviation INT"


def test_sums_of_products_are_exact():
    rng = np.random.default_rng(2)
    for rows, largest in ((1, 1), (7, 5), (64, 1000), (130, 2**40)):
        numbers = rng.integers(-largest, largest, (rows, 5), endpoint=True)
        assert (whitening.sums_of_products(numbers) == numbers.T.astype(object) @ numbers.astype(object)).all()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors far from zero, with rows that cannot be used and repeated ones."""
    rng = np.random.default_rng(3)
    vectors = (rng.normal(0, 1, (600, 12)) @ rng.normal(0, 1, (12, 12)) + 500).astype(np.float32)
    found = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    found += found[:5] + [(None, vectors[0].tolist())]
    bad = [None, [], [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], [3e38] * 12]
    return found + [(1000 + n, vector) for n, vector in enumerate(bad)]


def test_components_match_plain_arithmetic(spark, rows, scratch):
    folder = f"{scratch}/vectors"
    frame = spark.createDataFrame([(*row, "own", 1) for row in rows], SCHEMA).repartition(4)
    frame.write.parquet(f"{folder}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, folder).toPandas()
    good = rows[:606]
    x = np.array([[int(np.floor(1024 * np.float64(c))) + 100_000 for c in vector] for _, vector in good], object)
    n, sums = len(x), x.sum(axis=0)
    gaps = n * x - sums
    covariance = ((gaps.T @ gaps) / n**3).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    deviations = dict(zip([vec_id for vec_id, _ in good if vec_id is not None], (gaps**2).sum(axis=1), strict=False))
    assert all(deviations[row.vec_id] == row.deviation for row in found.dropna(subset="vec_id").itertuples())
    for component in range(1, 9):
        own = found[(found.component == component) & found.vec_id.notna()].drop_duplicates("vec_id").set_index("vec_id")
        want = (gaps / n).astype(float) @ axes[:, -component] / np.sqrt(variances[-component])
        got = own.whitened.loc[range(600)].to_numpy()
        assert min(np.abs(got - want[:600]).max(), np.abs(got + want[:600]).max()) < 1e-9
        assert own.explained.iloc[0] == pytest.approx(variances[-component] / np.trace(covariance))


def test_tables_without_variation(spark, scratch):
    """No rows give no rows; a direction in which nothing varies is no component."""
    for name, vectors in {"none": [], "null": [None], "one": [[1.0, 2.0]], "flat": [[1.0, 2.0], [2.0, 2.0]]}.items():
        rows = [(n, vector, None, None) for n, vector in enumerate(vectors)]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/{name}/embeddings.parquet")
        found = queries.whitened_embeddings(spark, f"{scratch}/{name}").collect()
        assert [abs(row.whitened) for row in found] == ([1.0, 1.0] if name == "flat" else [])
