from __future__ import annotations

import datetime as dt

from paddock.operators.relational import latest_snapshot, latest_snapshot_per_group, lookup
from paddock.operators.stats import exact_median


def test_lookup_keeps_orphans_and_repeats_on_duplicate_keys(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (9, "d")], "k int, v string")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux")], "k int, name string")
    out = lookup(fact, dim, "k", {"label": "name"})
    assert out.columns == ["k", "v", "label"]
    rows = sorted((r.v, r.label) for r in out.collect())
    assert rows == [("a", "one"), ("b", "deux"), ("b", "two"), ("c", None), ("d", None)]


def test_latest_snapshot_keeps_all_rows_at_greatest(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    df = spark.createDataFrame([(1, d1), (2, d2), (3, d2), (4, None)], "id int, d date")
    assert sorted(r.id for r in latest_snapshot(df, "d").collect()) == [2, 3]
    empty = df.where("id > 10")
    assert latest_snapshot(empty, "d").count() == 0
    only_null = df.where("d IS NULL")
    assert latest_snapshot(only_null, "d").count() == 0


def test_latest_snapshot_per_group(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    df = spark.createDataFrame(
        [(1, 2024, d1), (2, 2024, d2), (3, 2024, d2), (4, 2025, d1), (5, None, d2), (6, 2025, None)],
        "id int, year int, d date",
    )
    out = latest_snapshot_per_group(df, "d", ["year"])
    assert out.columns == ["id", "year", "d"]
    assert sorted(r.id for r in out.collect()) == [2, 3, 4]


def test_exact_median_matches_definition(spark):
    rows = [("a", v) for v in [5, 1, 3, 3, 9, 2]] + [("b", v) for v in [7, 7, 1]] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 3.0, "b": 7.0}
