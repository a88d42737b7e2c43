"""Sketch-based queries against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

from paddock import jobs


def test_lap_time_quantiles_within_rank_error(spark, sf_small):
    laps = jobs.silver_frames(spark, sf_small, ["lap_times"])["lap_times"]
    values = defaultdict(dict)
    for r in laps.collect():
        if r.milliseconds is not None:
            values[r.raceId][(r.driverId, r.lap)] = r.milliseconds
    got = {r.raceId: (r.p50_ms, r.p90_ms) for r in jobs.approx_lap_time_quantiles(spark, sf_small).collect()}
    assert set(got) == set(values)
    for race, per_lap in values.items():
        ordered = sorted(per_lap.values())
        n = len(ordered)
        slack = max(1, math.ceil(0.01 * n))
        for q, value in zip((0.5, 0.9), got[race]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (race, q, value)
            assert min(abs(r - target) for r in ranks) <= slack


def test_distinct_drivers_per_circuit_within_five_percent(spark, sf_small):
    frames = jobs.silver_frames(spark, sf_small, ["lap_times", "races"])
    circuit = {r.raceId: r.circuitId for r in frames["races"].collect()}
    exact = defaultdict(set)
    for r in frames["lap_times"].select("raceId", "driverId").collect():
        if r.raceId in circuit:
            exact[circuit[r.raceId]].add(r.driverId)
    got = {r.circuitId: r.drivers for r in jobs.approx_distinct_drivers_per_circuit(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for c, drivers in exact.items():
        assert abs(got[c] - len(drivers)) <= 0.05 * len(drivers)


def test_heavy_lap_drivers_rule(spark, sf_small):
    laps = jobs.silver_frames(spark, sf_small, ["lap_times"])["lap_times"]
    counts = defaultdict(int)
    for r in laps.select("driverId").collect():
        counts[r.driverId] += 1
    total = sum(counts.values())
    got = {r.driverId: (r.laps, r.share) for r in jobs.heavy_lap_drivers(spark, sf_small).collect()}
    for d, c in counts.items():
        if c >= 0.01 * total:
            assert d in got
        if c < 0.009 * total:
            assert d not in got
    for d, (n, share) in got.items():
        assert abs(n - counts[d]) <= 0.001 * total
        assert math.isclose(share, n / total)


def test_column_profile_is_close_to_exact_counts(spark, sf_small):
    for row in jobs.column_profile(spark, sf_small).collect():
        column = f'"{row.column_name}"'
        given = f"{column} IS NOT NULL AND {column}::VARCHAR <> '\\N'"
        total, missing, distinct = duckdb.sql(
            f"SELECT count(*), count(*) FILTER (NOT ({given})), count(DISTINCT {column}) FILTER ({given}) "
            f"FROM '{sf_small}/{row.table_name}.parquet'"
        ).fetchall()[0]
        assert (row.rows, row.missing) == (total, missing)
        assert abs(row.distinct_values - distinct) <= max(1, 0.05 * distinct), row
