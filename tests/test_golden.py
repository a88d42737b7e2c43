"""A small championship worked out by hand, from bronze rows to answers.

The drivers, teams and races below are made up for this test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.plans import gold as gold_plan
from paddock.plans import questions
from paddock.plans import silver as silver_plan

ALDER, BASALT = 1, 2
ADA, BO, CE, DI = 1, 2, 3, 4
TEAM = {ADA: ALDER, BO: ALDER, CE: BASALT, DI: BASALT}
POINTS = [25.0, 18.0, 15.0, 12.0]
US, LV = "United States Grand Prix", "Las Vegas Grand Prix"

# raceId, name, date, finishing order (the last car of race 4 retired)
RACES = [
    (1, US, dt.date(2024, 10, 20), [ADA, CE, BO, DI]),
    (2, LV, dt.date(2024, 11, 23), [ADA, BO, CE, DI]),
    (5, US, dt.date(2025, 10, 19), [CE, DI, ADA, BO]),
    (4, LV, dt.date(2025, 11, 22), [DI, CE, BO, ADA]),
    (3, "Harbour Grand Prix", dt.date(2025, 12, 7), None),
]
RETIRED = {(4, ADA)}


@pytest.fixture(scope="module")
def bronze(spark):
    drivers = spark.createDataFrame(
        [(ADA, "ada", "Ada", "Arden"), (BO, "bo", "Bo", "Birk"), (CE, "ce", "Cé", "Corvo"), (DI, "di", "Di", "Dune")],
        "driverId bigint, driverRef string, forename string, surname string",
    )
    constructors = spark.createDataFrame(
        [(ALDER, "alder", "Alder", "\\N"), (BASALT, "basalt", "Basalt", "\\N")],
        "constructorId bigint, constructorRef string, name string, url string",
    )
    status = spark.createDataFrame([(1, "Finished"), (2, "Engine")], "statusId bigint, status string")
    circuits = spark.createDataFrame([(1, "c", "Circuit", " u.s. ")], "circuitId bigint, circuitRef string, name string, country string")
    races = spark.createDataFrame(
        [(rid, d.year, i + 1, 1, name, d, "\\N") for i, (rid, name, d, _) in enumerate(RACES)],
        "raceId bigint, year int, round int, circuitId bigint, name string, date date, sprint_date string",
    )
    results, ds, cs = [], [], []
    rid_seq = 0
    totals: dict = {}
    wins: dict = {}
    for rid, _, d, order in RACES:
        if order is None:
            continue
        if d.month == 10 and d.year == 2024:
            totals, wins = {}, {}
        if d.year == 2025 and rid == 5:
            totals, wins = {}, {}
        for place, drv in enumerate(order, start=1):
            rid_seq += 1
            retired = (rid, drv) in RETIRED
            pts = 0.0 if retired else POINTS[place - 1]
            pos = "\\N" if retired else str(place)
            results.append((rid_seq, rid, drv, TEAM[drv], str(place), pos, "R" if retired else pos, place, pts, 2 if retired else 1))
            for key, amount in ((("d", drv), pts), (("c", TEAM[drv]), pts)):
                totals[key] = totals.get(key, 0.0) + amount
            if place == 1:
                wins[("d", drv)] = wins.get(("d", drv), 0) + 1
                wins[("c", TEAM[drv])] = wins.get(("c", TEAM[drv]), 0) + 1
        drv_rank = sorted([k for k in totals if k[0] == "d"], key=lambda k: (-totals[k], k[1]))
        for pos, k in enumerate(drv_rank, start=1):
            ds.append((len(ds) + 1, rid, k[1], totals[k], pos, str(pos), wins.get(k, 0)))
        team_rank = sorted([k for k in totals if k[0] == "c"], key=lambda k: (-totals[k], k[1]))
        for pos, k in enumerate(team_rank, start=1):
            cs.append((rid * 100 + k[1], rid, k[1], totals[k], pos, str(pos), wins.get(k, 0)))
    result_ddl = ("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, grid string, "
                  "position string, positionText string, positionOrder int, points double, statusId bigint")
    sprint = [(900, 5, BO, ALDER, "1", "1", "1", 1, 0.0, 1), (901, 5, DI, BASALT, "2", "2", "2", 2, 0.0, 1)]
    standing_ddl = "{}Id bigint, raceId bigint, {}Id bigint, points double, position int, positionText string, wins int"
    return {
        "drivers": drivers, "constructors": constructors, "status": status, "circuits": circuits, "races": races,
        "results": spark.createDataFrame(results, result_ddl),
        "sprint_results": spark.createDataFrame(sprint, result_ddl),
        "driver_standings": spark.createDataFrame(ds, standing_ddl.format("driverStandings", "driver")),
        "constructor_standings": spark.createDataFrame(cs, standing_ddl.format("constructorStandings", "constructor")),
    }


@pytest.fixture(scope="module")
def silver(bronze):
    return {t: silver_plan.load_silver(df, t) for t, df in bronze.items()}


@pytest.fixture(scope="module")
def gold(silver):
    return gold_plan.gold_frames(silver, gold_plan.buildable(silver))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_silver_cleans_country_and_missing_tokens(silver):
    assert rows(silver["circuits"].select("country")) == [("USA",)]
    assert silver["results"].where("position IS NULL").count() == 1
    assert dict(silver["results"].dtypes)["grid"] == "int"


def test_constructor_standings_for_season(gold):
    out = questions.constructor_standings_for_season(gold["constructor_standings"], 2025)
    assert rows(out) == [("Basalt", 1, 86.0, LV, dt.date(2025, 11, 22)), ("Alder", 2, 42.0, LV, dt.date(2025, 11, 22))]


def test_podiums(gold):
    podium = questions.race_podium(gold["results"], US, 2025)
    assert rows(podium) == [("Cé Corvo", 1, "Basalt"), ("Di Dune", 2, "Basalt"), ("Ada Arden", 3, "Alder")]
    who_won = questions.race_podium(gold["results"], LV, 2025)
    assert rows(who_won) == [("Di Dune", 1, "Basalt"), ("Cé Corvo", 2, "Basalt"), ("Bo Birk", 3, "Alder")]
    assert rows(questions.race_winner(gold["results"], US, 2025)) == [("Cé Corvo", 1, "Basalt")]


def test_last_race_podium_ignores_unrun_races(gold, silver):
    out = questions.last_race_podium(gold["results"], silver["races"], silver["results"])
    assert rows(out) == [(LV, 2025, "Di Dune", 1, "Basalt"), (LV, 2025, "Cé Corvo", 2, "Basalt"), (LV, 2025, "Bo Birk", 3, "Alder")]


def test_wins_only_from_final_snapshots(gold):
    out = questions.driver_wins_over_years(gold["driver_standings"], 2016, 2025)
    assert rows(out) == [("Ada Arden", 2), ("Cé Corvo", 1), ("Di Dune", 1)]
    assert rows(questions.driver_wins_in_season(gold["driver_standings"])) == [("Cé Corvo", 1), ("Di Dune", 1)]


def test_constructor_champions(gold):
    out = questions.constructor_champions(gold["constructor_standings"])
    assert rows(out) == [(2025, "Basalt", 86.0, 2), (2024, "Alder", 83.0, 2)]


def test_gold_sprint_results_come_from_sprint_rows(gold):
    assert gold["results"].count() == 16
    sprint = gold["sprint_results"]
    assert sprint.count() == 2
    assert sorted(r.driver for r in sprint.collect()) == ["Bo Birk", "Di Dune"]
    assert sprint.columns == gold["results"].columns


def test_gold_columns_follow_source_order(gold):
    assert gold["results"].columns == [
        "resultId", "grid", "position", "positionOrder", "points", "race", "year", "driver", "constructorName", "status",
    ]
    assert gold["races"].columns == ["year", "round", "name", "date", "circuit", "country"]


def test_unknown_source_column_reaches_gold(spark, bronze):
    extra = bronze["results"].withColumn("note", F.lit("\\N"))
    silver = {t: silver_plan.load_silver(df, t) for t, df in {**bronze, "results": extra}.items()}
    out = gold_plan.gold_frame(silver, "results")
    assert "note" in out.columns
    assert out.where("note IS NULL").count() == 16


def test_questions_from_stored_gold(spark, silver, namespace):
    from paddock.plans.gold import store_gold_table, stored_gold

    store_gold_table(spark, silver, "driver_standings", namespace)
    g = stored_gold(spark, namespace, ["driver_standings"])
    out = questions.driver_wins_over_years(g["driver_standings"], 2016, 2025)
    assert rows(out) == [("Ada Arden", 2), ("Cé Corvo", 1), ("Di Dune", 1)]
