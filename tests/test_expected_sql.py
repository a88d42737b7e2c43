"""Each job against DuckDB SQL that states its result over the same source tables.

The SQL files sit beside the plans; rows are compared as multisets,
with floating-point values rounded to 6 significant digits.
"""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from paddock import jobs

SQL_DIR = Path(jobs.__file__).parent / "plans" / "sql"
TABLES = ("statuses circuits constructors drivers races results sprint_results qualifying "
          "lap_times pit_stops driver_standings constructor_standings").split()
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, datetime.datetime) and v.time() == datetime.time():
        return v.date()
    return v


def expected(sf_dir: str, name: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    return list(rel.columns), Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def test_every_sql_file_has_a_job():
    assert len(CASES) == len(list(SQL_DIR.glob("*.sql")))


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    cols, want = expected(sf_small, name)
    assert df.columns == cols
    assert got == want


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql_on_odd_rows(spark, data_root, name):
    odd = str(data_root / "odd")
    df = getattr(jobs, name)(spark, odd)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    _, want = expected(odd, name)
    assert got == want
