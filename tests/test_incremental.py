"""Gold refreshed from changed deliveries against gold built anew."""

from __future__ import annotations

from collections import Counter

import pytest

from paddock.plans import gold, silver
from paddock.sources.catalog import ensure_namespace, ensure_table, replace_partitions


@pytest.fixture(scope="module")
def delivery(spark, data_root):
    return silver.silver_frames(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def few(delivery):
    """Enough tables for the results."""
    return {t: delivery[t] for t in ("results", "races", "drivers", "constructors", "status")}


def rows(df, columns=None) -> Counter:
    return Counter(map(tuple, df.select(columns or df.columns).collect()))


def files(spark, namespace, tables):
    return {t: set(spark.table(f"{namespace}.{t}").inputFiles()) for t in tables}


def test_partitions_are_filled_replaced_and_dropped(spark, namespace):
    ensure_namespace(spark, namespace)
    name, location = f"{namespace}.seasons", spark.catalog.getDatabase(namespace).locationUri
    first = spark.createDataFrame([("a", 2001), ("b", 2001), ("c", 2002), ("d", None)], "driver STRING, year INT")
    ensure_table(spark, name, first.schema, f"{location}/seasons-first", partition_by=("year",))
    assert replace_partitions(first, name, "year") == {2001: 2, 2002: 1, None: 1}
    assert rows(spark.table(name)) == rows(first)
    second = spark.createDataFrame([("e", 2001), ("f", 2003), ("g", 2004)], "driver STRING, year INT")
    assert replace_partitions(second, name, "year", [2001, 2003, None]) == {2001: 1, 2003: 1}
    assert rows(spark.table(name)) == Counter([("c", 2002), ("e", 2001), ("f", 2003)])
