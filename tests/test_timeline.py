"""The story of a race, lap by lap, on a made-up race."""

from __future__ import annotations

from paddock.plans.report import race_timeline


def test_laps_are_shuffled_once(spark):
    laps = [(1, 5, 1, 1, 95), (1, 6, 1, 2, 96), (1, 5, 2, 2, 99), (1, 6, 2, 1, 90), (1, 6, 3, 1, 90), (1, 5, 4, 1, 89), (1, 6, 4, 2, 89)]
    stops = [(1, 5, 2), (1, 5, 3)]
    results = [(1, 5, 1, 1, 4), (1, 6, None, 2, 4)]
    events = race_timeline(
        spark.createDataFrame(laps * 2, "raceId bigint, driverId bigint, lap int, position int, milliseconds int"),
        spark.createDataFrame(stops * 2, "raceId bigint, driverId bigint, lap int"),
        spark.createDataFrame(results, "raceId bigint, driverId bigint, position int, positionOrder int, laps int"),
    )
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(raceId") == 2  # laps with stops, and results
    assert sorted(tuple(row)[1:4] + (row.place or 0,) for row in events.collect()) == [
        (1, "lead", 5, 1), (2, "fastest", 6, 1), (2, "lead", 6, 1), (2, "pit", 5, 2), (3, "pit", 5, 0),
        (4, "fastest", 5, 1), (4, "fastest", 6, 2), (4, "finish", 5, 1), (4, "lead", 5, 1), (4, "out", 6, 0),
    ]
