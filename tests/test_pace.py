"""Pace changes against every way to divide a car's laps, on made-up lap times."""

from __future__ import annotations

import random
from itertools import combinations, pairwise
from statistics import median

import numpy as np

from paddock.plans import laps


def best_by_trying(times: list[int], run_cost: int) -> list[int]:
    options = []
    for size in range(len(times)):
        for cuts in combinations(range(1, len(times)), size):
            runs = [times[a:b] for a, b in pairwise([0, *cuts, len(times)])]
            cost = sum(run_cost + sum(abs(time - median(run)) for time in run) for run in runs)
            options.append((cost, len(runs), [len(run) for run in runs], [0, *cuts]))
    return min(options)[3]


def test_the_cheapest_division_is_found():
    rng = random.Random(12)
    for _ in range(400):
        times = [rng.choice([0, 1, 2, 5, 9]) for _ in range(rng.randint(1, 9))]
        cost = rng.randint(0, 9)
        assert laps.best_runs(times, cost) == best_by_trying(times, cost)


def test_cars_are_divided_together_as_one_by_one():
    rng = np.random.default_rng(5)
    for n in range(1, 9):
        times = rng.choice([0, 1, 2, 5, 9], size=(50, n))
        assert laps.best_runs_of_cars(times, 3) == [best_by_trying(own, 3) for own in times.tolist()]


def test_changes_of_two_cars(spark):
    """One car slows down from lap 4 on and has no lap 5; the other keeps its pace."""
    times = {1: 90_000, 2: 90_200, 3: 90_100, 4: 110_000, 6: 110_400, 7: 110_200}
    rows = [(7, 1, lap, 1, ms) for lap, ms in times.items()] * 2 + [(7, 2, lap, 2, 91_000 + lap) for lap in range(1, 8)]
    df = spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, lap INT, position INT, milliseconds INT")
    assert [tuple(row) for row in laps.pace_changes(df).collect()] == [(7, 1, 4, 90_100.0, 110_200.0)]
    assert laps.pace_changes(df.limit(0)).count() == 0
