"""Keys and references found from values alone, against plain Python over all rows."""

from __future__ import annotations

from itertools import combinations

import pytest

from paddock import jobs
from paddock.plans import discovery
from paddock.sources import bronze

WHOLE = ("tinyint", "smallint", "int", "bigint")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def tables(spark, folder) -> dict:
    return {jobs.SOURCE_NAMES[t]: df for t, df in bronze.read_sources(spark, folder).items()}


def smallest_by_trying(df) -> set[tuple[str, int]]:
    rows = set(map(tuple, df.collect()))
    names = df.columns

    def is_key(places) -> bool:
        return len({tuple(row[n] for n in places) for row in rows}) == len(rows)

    single = [n for n in range(len(names)) if is_key([n])]
    others = [n for n in range(len(names)) if n not in single]
    found = [(n,) for n in single]
    for size in range(2, len(others) + 1):
        if more := [places for places in combinations(others, size) if is_key(places)]:
            found += more
            break
        if size == 2 and not is_key(others):
            break
    return {(",".join(names[n] for n in places), len(places)) for places in found}


def test_smallest_keys_match_trying_all_sets(spark, folder, tables):
    got = {table: set() for table in tables}
    for row in jobs.candidate_keys(spark, folder).collect():
        got[row.table_name].add((row.key_columns, row.size))
    assert got == {table: smallest_by_trying(df) for table, df in tables.items()}


def test_keys_of_small_tables(spark):
    """Made-up tables: copies count once, NULL equals NULL, and a table may have no key beside single columns."""
    df = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "a", None), (2, "a", None)], "x INT, y STRING, z STRING")
    assert discovery.smallest_keys(df) == [("x", "y")]
    assert discovery.smallest_keys(df, probe_rows=1) == [("x", "y")]
    assert discovery.smallest_keys(df.select("x")) == [("x",)]
    assert discovery.smallest_keys(spark.createDataFrame([(1, 1, 5), (2, 1, 5)], "x INT, y INT, z INT")) == [("x",)]


def test_keys_of_tables_larger_than_the_sample(spark):
    """Made-up rows with copies and missing values; the sample alone would take ``(x, z)`` for a key."""
    rows = [(n // 10, n % 10, n // 7 if n % 50 else None) for n in range(300)]
    df = spark.createDataFrame(rows + rows[:40], "x INT, y INT, z INT")
    for sample_rows in (5, 100, 1000):
        assert discovery.smallest_keys(df, probe_rows=3, sample_rows=sample_rows) == [("x", "y")]


def test_whole_table_is_read_only_for_likely_keys(spark, monkeypatch):
    """Made-up rows: a pair that is a key shows that all other columns together are one, too."""
    tried = []
    is_key = discovery._is_key
    monkeypatch.setattr(discovery, "_is_key", lambda df, columns: tried.append(columns) or is_key(df, columns))
    paired = spark.createDataFrame([(n, n // 10, n % 10, n % 3, 0) for n in range(300)], "id INT, x INT, y INT, z INT, w INT")
    assert discovery.smallest_keys(paired, probe_rows=100, sample_rows=150) == [("id",), ("x", "y")]
    assert tried[0] == ("id",) and ("x", "y") in tried and ("x", "y", "z", "w") not in tried
    # only the last two rows agree in all columns but the id, so that no larger set needs to be tried
    tried.clear()
    repeated = spark.createDataFrame([(n, min(n, 298) // 10, min(n, 298) % 10, 0) for n in range(300)], "id INT, x INT, y INT, z INT")
    assert discovery.smallest_keys(repeated, probe_rows=100, sample_rows=150) == [("id",)]
    assert len(tried) == len(set(tried))
    assert discovery.smallest_keys(repeated.select("id", "x", "y"), probe_rows=100, sample_rows=150) == [("id",)]
