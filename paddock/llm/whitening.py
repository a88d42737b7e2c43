"""Embeddings turned into uncorrelated components of equal variance.

Components are fixed-point numbers, so their products can be summed without rounding. Each
task packs every bit of every dimension across its rows into machine words: the number of
common ones of two such bit planes, weighted by the planes' places, adds up to the sum of
products. The covariance is centred as whole numbers, and only then becomes floating-point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Steps of the fixed-point numbers in one unit, and what is added to them.
STEPS, OFFSET = 1024, 100_000
#: Rows whose bits are packed at a time.
ROWS_AT_ONCE = 4096
#: Vectors with larger components are left out.
LARGEST = 2.0**31
#: Components with a smaller share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-11


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and below ``LARGEST``."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def fixed_point(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch of at most ``ROWS_AT_ONCE`` rows with its ``embedding`` as whole numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            entries = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part, np.floor(entries * STEPS).astype(np.int64).reshape(-1, size) + OFFSET


def sums_of_products(numbers: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of all products of two columns, as Python integers."""
    lowest = numbers.min(axis=0)
    shifted = (numbers - lowest).astype(np.uint64)
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = np.stack([np.packbits((shifted >> np.uint64(bit)) & np.uint64(1) > 0, axis=0) for bit in range(bits)])
    planes = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8), (0, 0))).transpose(0, 2, 1)
    planes = np.ascontiguousarray(planes).view(np.uint64)
    products = np.zeros((numbers.shape[1],) * 2, object)
    for place in range(2 * bits - 1):
        common = np.zeros(products.shape, np.int64)
        for bit in range(max(0, place - bits + 1), min(place, bits - 1) + 1):
            for column, plane in enumerate(planes[bit]):
                common[column] += np.bitwise_count(plane & planes[place - bit]).sum(axis=1, dtype=np.int64)
        products += common.astype(object) << place
    sums, lowest = shifted.astype(object).sum(axis=0), lowest.astype(object)
    return products + np.outer(lowest, sums) + np.outer(sums, lowest) + len(numbers) * np.outer(lowest, lowest)


@dataclass(frozen=True)
class Whitening:
    """``sums`` of the fixed-point numbers of ``rows`` vectors; ``axes`` and ``variances`` of the components."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        """``rows`` times each number's distance from the mean, exact."""
        return self.rows * numbers.astype(object) - self.sums

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.rows).astype(np.float64) @ (self.axes / np.sqrt(self.variances))


def learn_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The leading ``components`` of all usable rows of ``vectors``, or None if there are no rows.

    ``vectors`` has ``embedding``. Repeated rows count each time. If lengths differ, only vectors of the most
    frequent length count (of equally frequent ones, the greatest). Directions in which
    the vectors do not vary are no components.
    """
    clean = vectors.where(usable(F.col("embedding"))).select("embedding")
    lengths = clean.groupBy(F.size("embedding").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    left, right = np.triu_indices(size + 1)
    schema = pa.schema({"pair": pa.int32(), "total": pa.decimal128(38, 0)})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2, object)
        for _, numbers in fixed_point(batches, size):
            # products with a column of ones are the sums
            total += sums_of_products(np.column_stack([np.ones(len(numbers), np.int64), numbers]))
        if total[0, 0]:
            totals = pa.array([Decimal(value) for value in total[left, right]], schema.field("total").type)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(left)), pa.int32()), totals], schema=schema)

    partial = clean.where(F.size("embedding") == size).mapInArrow(add_up, from_arrow_schema(schema))
    totals = np.zeros((size + 1,) * 2, object)
    for pair, total in partial.groupBy("pair").agg(F.sum("total").alias("total")).collect():
        totals[left[pair], right[pair]] = totals[right[pair], left[pair]] = int(total)
    rows, sums = totals[0, 0], totals[0, 1:]
    covariance = ((rows * totals[1:, 1:] - np.outer(sums, sums)) / rows**2).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    leading = np.flatnonzero(variances > max(variances[-1], 0) * LEAST_VARIANCE)[::-1][:components]
    trace = max(np.trace(covariance), np.finfo(float).tiny)
    return Whitening(rows, sums, axes[:, leading], variances[leading], variances[leading] / trace)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (a number per component) of every usable row.

    ``deviation`` is the squared distance from the mean, times the squared number of rows
    learned from, as an exact whole number (null beyond 38 digits). Vectors of another length than the model's are left out.
    """
    size = len(model.sums)
    schema = pa.schema({"vec_id": pa.int64(), "deviation": pa.decimal128(38, 0), "whitened": pa.list_(pa.float64())})

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, numbers in fixed_point(batches, size):
            centred = model.centred(numbers)
            squares = (centred**2).sum(axis=1)
            deviations = pa.array([Decimal(x) if x < 10**38 else None for x in squares], schema.field("deviation").type)
            whitened = pa.array(list(model.whiten(centred)), schema.field("whitened").type)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), deviations, whitened], schema=schema)

    clean = vectors.where(usable(F.col("embedding")) & (F.size("embedding") == size))
    return clean.select("vec_id", "embedding").mapInArrow(project, from_arrow_schema(schema))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity."""
    if not components:
        return 0.0
    entry = F.col("whitened").getItem
    pairs = [(a, b) for a in range(components) for b in range(a + 1)]
    errors = [F.abs(F.covar_pop(entry(a), entry(b)) - float(a == b)) for a, b in pairs]
    return max(whitened.agg(*[error.alias(f"e{n}") for n, error in enumerate(errors)]).first())
