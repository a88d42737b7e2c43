"""Two short races worked out by hand, and what every analysis says about them.

The drivers, teams, laps and stops are made up for this test. Copies of a lap and of a
stop, a retired car, an unknown status and a malformed qualifying time are among them.
"""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.plans import laps, report

DAY = dt.date(2024, 5, 5)


@pytest.fixture(scope="module")
def t(spark):
    frame = spark.createDataFrame
    lap_rows = [
        (1, 1, 1, 2, 100), (1, 1, 2, 1, 90), (1, 1, 2, 1, 90), (1, 1, 3, 1, 90),
        (1, 2, 1, 1, 98), (1, 2, 2, 2, 95), (1, 2, 3, 2, 91), (1, 3, 1, 3, 110),
        (2, 2, 1, 1, 89), (2, 2, 2, 1, 92), (2, 2, 3, 1, 93), (2, 1, 1, 2, 95), (2, 1, 2, 2, 97),
    ]
    return {
        "races": frame(
            [(1, 2024, 1, 10, "Valley Grand Prix", DAY), (2, 2025, 1, 10, "Valley Grand Prix", dt.date(2025, 5, 4))],
            "raceId bigint, year int, round int, circuitId bigint, name string, date date",
        ),
        "drivers": frame([(1, "Ada", "Arden"), (2, "Bo", "Birk"), (3, "Cy", "Corvo")], "driverId bigint, forename string, surname string"),
        "constructors": frame([(5, "Alder"), (6, "Basalt")], "constructorId bigint, name string"),
        "status": frame([(1, "Finished"), (2, "Engine")], "statusId bigint, status string"),
        "results": frame(
            [
                (1, 1, 1, 5, 2, 1, 1, 25.0, 3, 1), (2, 1, 2, 5, 1, 2, 2, 18.0, 3, 1), (3, 1, 3, 6, 0, None, 3, 0.0, 2, 9),
                (4, 2, 1, 6, 1, None, 2, 0.0, 2, 2), (5, 2, 2, 5, 2, 1, 1, 25.0, 3, 1),
            ],
            "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, grid int, position int, "
            "positionOrder int, points double, laps int, statusId bigint",
        ),
        "sprint_results": frame([(1, 1, 2), (1, 2, 1), (2, 3, 1)], "raceId bigint, driverId bigint, positionOrder int"),
        "qualifying": frame(
            [(1, 1, 2, 1, "1:20.500", "1:19.000", None), (2, 1, 1, 2, "1:20.000", "1:2", ""), (3, 1, 3, 3, None, None, None)],
            "qualifyId bigint, raceId bigint, driverId bigint, position int, q1 string, q2 string, q3 string",
        ),
        "lap_times": frame(lap_rows, "raceId bigint, driverId bigint, lap int, position int, milliseconds int"),
        "pit_stops": frame(
            [(1, 1, 1, 2, 20000), (1, 1, 1, 2, 20000), (1, 2, 1, 1, 22000), (1, 2, 2, 2, 30000)],
            "raceId bigint, driverId bigint, stop int, lap int, milliseconds int",
        ),
    }


def test_race_report_finds_the_race_by_name(t):
    found = {tuple(row) for row in report.race_report(t, " valley  GRAND prix ", 2024).collect()}
    assert found == {
        (1, DAY, "Ada Arden", "Alder", 2, 2, 1, 25.0, 2, 90, 1, 20000),
        (2, DAY, "Bo Birk", "Alder", 1, 1, 2, 18.0, 1, 91, 2, 52000),
        (3, DAY, "Cy Corvo", "Basalt", 3, 0, 3, 0.0, 0, 110, 0, 0),
    }
