"""Held-out quality of the learned models and exactness of the sequential
and iterative jobs against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock import jobs


@pytest.fixture(scope="module")
def sf_mid(data_root):
    return str(data_root / "sf0.01")


def auc(scores, labels):
    """Area under the ROC curve by ranks (ties get the average rank)."""
    pairs = sorted(zip(scores, labels))
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(r for r, (_, y) in zip(ranks, pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_podium_model_beats_grid_and_is_calibrated(spark, sf_mid):
    scored = jobs.podium_model(spark, sf_mid)
    results = jobs.silver_frames(spark, sf_mid, ["results"])["results"]
    rows = scored.join(results, "resultId").select(
        "p_podium", "grid", (F.col("position").isNotNull() & (F.col("positionOrder") <= 3)).alias("y")
    ).collect()
    assert len(rows) == scored.count() > 0
    labels = [bool(r.y) for r in rows]
    probs = [r.p_podium for r in rows]
    assert all(0.0 <= p <= 1.0 for p in probs)
    worst = max(r.grid or 0 for r in rows) + 1
    grid_score = [-(r.grid if r.grid else worst) for r in rows]
    assert auc(probs, labels) >= auc(grid_score, labels)
    assert abs(sum(probs) / len(probs) - sum(labels) / len(labels)) <= 0.03


def test_lap_forecast_beats_last_lap_on_held_out_laps(spark, sf_mid):
    out = jobs.lap_time_forecast(spark, sf_mid)
    laps = jobs.silver_frames(spark, sf_mid, ["lap_times"])["lap_times"].select(
        "raceId", "driverId", "lap", "milliseconds"
    ).dropDuplicates(["raceId", "driverId", "lap"])
    judged = out.join(laps, ["raceId", "driverId", "lap"]).where(
        F.col("forecast_ms").isNotNull() & F.col("actual_ms").isNotNull()
    )
    err = judged.agg(
        F.avg(F.abs(F.col("forecast_ms") - F.col("actual_ms"))).alias("model"),
        F.avg(F.abs(F.col("milliseconds") - F.col("actual_ms"))).alias("naive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n > 1000
    assert err.model < err.naive


def test_pace_clusters_cover_every_driver_once(spark, sf_mid):
    out = jobs.driver_pace_clusters(spark, sf_mid)
    rows = out.collect()
    drivers = [r.driverId for r in rows]
    assert len(drivers) == len(set(drivers)) > 0
    lapped = jobs.silver_frames(spark, sf_mid, ["lap_times"])["lap_times"].select("driverId").distinct().count()
    assert len(drivers) == lapped
    pace = defaultdict(list)
    for r in rows:
        pace[r.cluster].append(r.race_pace)
    means = [sum(v) / len(v) for _, v in sorted(pace.items())]
    assert means == sorted(means)


def test_driver_strength_solves_its_equations(spark, sf_small):
    """Strengths put back into their definition, race by race, give themselves."""
    frames = jobs.silver_frames(spark, sf_small, ["results", "races"])
    year = {r.raceId: r.year for r in frames["races"].collect()}
    places = defaultdict(dict)
    for r in frames["results"].collect():
        if r.raceId in year:
            places[r.raceId][r.driverId] = min(r.positionOrder, places[r.raceId].get(r.driverId, r.positionOrder))
    got = {(r.year, r.driverId): (r.strength, r.races) for r in jobs.driver_strength_by_season(spark, sf_small).collect()}
    earned = defaultdict(list)
    for race, cars in places.items():
        for driver, place in cars.items():
            rivals = [d for d in cars if d != driver]
            if rivals:
                beaten = sum((cars[d] > place) + (cars[d] == place) / 2 for d in rivals) / len(rivals)
                earned[year[race], driver].append(beaten + sum(got[year[race], d][0] for d in rivals) / len(rivals) / 2)
    assert got.keys() == earned.keys()
    for key, shares in earned.items():
        assert got[key] == (pytest.approx(sum(shares) / len(shares), rel=5e-5), len(shares))


def test_driver_strength_recovers_a_known_order(spark):
    """A made-up season of ten drivers who always finish in the order of their numbers."""
    from paddock.plans import ratings

    results = spark.createDataFrame([(race, d, d) for race in range(6) for d in range(1, 11)], "raceId bigint, driverId bigint, positionOrder int")
    races = spark.createDataFrame([(race, 2020) for race in range(6)], "raceId bigint, year int")
    rows = ratings.driver_strength_by_season(results, races).orderBy("strength", ascending=False).collect()
    assert [r.driverId for r in rows] == list(range(1, 11))
    assert sum(r.strength for r in rows) / 10 == pytest.approx(1)


def test_teammate_components_match_union_find(spark, sf_mid):
    results = jobs.silver_frames(spark, sf_mid, ["results"])["results"].select(
        "raceId", "constructorId", "driverId"
    ).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in results:
        find(r.driverId)
        groups[(r.raceId, r.constructorId)].append(r.driverId)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp_min = defaultdict(lambda: math.inf)
    for d in parent:
        comp_min[find(d)] = min(comp_min[find(d)], d)
    want = {d: comp_min[find(d)] for d in parent}
    got = {r.driverId: r.component_id for r in jobs.teammate_components(spark, sf_mid).collect()}
    assert got == want


def test_components_on_a_long_chain(spark, monkeypatch):
    """Ten thousand nodes in a row, in mixed order and broken once, need few rounds."""
    from paddock.operators import graph

    rounds = []
    step = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda links: rounds.append(1) or step(links))
    n = 10_000
    place = [i * 7919 % n for i in range(n)]
    edges = spark.createDataFrame([(place[i + 1], place[i]) for i in range(n - 1) if i != 2999], "src long, dst long")
    got = {r.id: r.component for r in graph.connected_components(edges).collect()}
    first, second = place[:3000], place[3000:]
    assert got == dict.fromkeys(first, min(first)) | dict.fromkeys(second, min(second))
    assert len(rounds) < 25
