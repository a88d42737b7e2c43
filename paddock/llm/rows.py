"""Running a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

#: Rows turned into Python objects at a time, so that long texts stay few in memory.
ROWS_AT_ONCE = 256


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of every batch as Python lists, ``ROWS_AT_ONCE`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield [column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns]


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    arrays = [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def flat_map(frame: DataFrame, prepare: Callable[[], Callable[..., Iterable[tuple]]], schema: pa.Schema) -> DataFrame:
    """Every row that the function from ``prepare()`` returns for each row of ``frame``.

    ``prepare`` runs once in each task and returns a function that takes one
    row's values in column order.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for columns in slices(batches):
            yield record_batch([row for values in zip(*columns, strict=True) for row in function(*values)], schema)

    return frame.mapInArrow(task, from_arrow_schema(schema))
