"""Race strategy, title decisions, histories and reports on small hand-worked rows, made up for these tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import history, season, strategy
from paddock.plans.report import name_key
from paddock.sources import bronze

LAPS = "raceId bigint, driverId bigint, lap int, position int, milliseconds int"
STOPS = "raceId bigint, driverId bigint, stop int, lap int, milliseconds int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_neutralisation_is_a_run_of_slow_laps(spark):
    times = [100, 100, 130, 140, 100, 100, 150]
    laps = [(1, car, n + 1, car, ms) for n, ms in enumerate(times) for car in (1, 2)] * 2
    found = strategy.race_neutralisations(spark.createDataFrame(laps, LAPS))
    assert rows(found) == [(1, 3, 4, 2, 70.0), (1, 7, 7, 1, 50.0)]


def test_tyre_wear_ignores_the_first_lap_and_slow_laps(spark):
    times = [500, 100, 102, 104, 300, 108, 110]
    laps = spark.createDataFrame([(1, 1, n + 1, 1, ms) for n, ms in enumerate(times)] * 2, LAPS)
    results = spark.createDataFrame([(1, 1, 7)], "raceId bigint, driverId bigint, laps int")
    found = strategy.tyre_degradation(results, spark.createDataFrame([], STOPS), laps)
    assert rows(found) == [(1, 1, 1, 5, 2.0)]


@pytest.mark.parametrize("after, succeeded", [((1, 2), True), ((2, 1), False)])
def test_undercut_is_judged_after_the_answer(spark, after, succeeded):
    # car 7 follows car 8, stops on lap 3, and car 8 answers on lap 4
    places = {7: [2, 2, 3, 2, after[0]], 8: [1, 1, 1, 1, after[1]]}
    laps = [(1, car, n + 1, place, 90000) for car, own in places.items() for n, place in enumerate(own)]
    stops = [(1, 7, 1, 3, 22000), (1, 7, 1, 3, 22000), (1, 8, 1, 4, 22000)]
    found = strategy.undercuts(spark.createDataFrame(laps, LAPS), spark.createDataFrame(stops, STOPS))
    assert rows(found) == [(1, 7, 8, 3, 4, succeeded)]


def test_title_is_decided_when_no_race_can_turn_it(spark):
    day = datetime.date(2020, 5, 1)
    races = spark.createDataFrame(
        [(1, 2020, day, 1), (2, 2020, day, 2), (3, 2020, day + datetime.timedelta(7), 3)],
        "raceId bigint, year int, date date, round int",
    )
    scored = "raceId bigint, driverId bigint, points double"
    results = spark.createDataFrame([(1, 5, 10.0), (1, 6, 4.0), (2, 5, 10.0), (2, 6, 6.0)], scored)
    standings = spark.createDataFrame([(1, 5, 10.0), (1, 6, 4.0), (2, 5, 21.0), (2, 6, 10.0)], scored)
    sprints = spark.createDataFrame([], scored)
    assert rows(season.title_decided(standings, races, results, sprints)) == [(2020, 2, 5, 21.0, 11.0, 1)]
    level = standings.withColumn("points", F.lit(20.0))
    assert rows(season.title_decided(level, races, results, sprints)) == []


def test_history_keeps_versions_and_repeats_change_nothing(spark, namespace):
    spark.sql(f"CREATE DATABASE {namespace}")
    table = f"{namespace}.history"
    first, second, third = (datetime.date(2026, 1, day) for day in (5, 12, 19))
    schema = "id bigint, points double"
    for taken, data in [(first, [(1, 5.0), (2, None), (3, 1.0)]), (second, [(1, 6.0), (2, None)]),
                        (third, [(1, 6.0), (2, None), (3, 1.0)])]:
        snapshot = spark.createDataFrame(data, schema)
        for _ in range(2):
            stored = history.record_snapshot(spark, table, snapshot, taken)
    expected = {(1, 5.0, first, second), (1, 6.0, second, None), (2, None, first, None),
                (3, 1.0, first, second), (3, 1.0, third, None)}
    assert {tuple(r) for r in stored.collect()} == expected and stored.count() == len(expected)
    # a snapshot without changes counts as well
    history.record_snapshot(spark, table, snapshot, datetime.date(2026, 1, 26))
    for older in (second, datetime.date(2026, 1, 25)):
        with pytest.raises(ValueError, match="later than"):
            history.record_snapshot(spark, table, snapshot, older)


def test_names_match_whatever_their_case_spaces_and_accents(spark):
    alike = [" são  PAULO gp ", "São Paulo GP"]
    names = spark.createDataFrame([(n,) for n in [*alike, "Sao Paulo GP", "SaoPaulo GP", None]], "name string")
    kept = names.where(name_key(F.col("name")) == name_key("São Paulo GP"))
    assert {r.name for r in kept.collect()} == set(alike)


def test_undeclared_text_is_typed_by_its_values(spark):
    data = [("1", "1.5", "007", "9999999999", None, "x"), (None, "-2", "1", "1", None, "2")]
    typed = bronze.type_by_values(spark.createDataFrame(data, "a string, b string, c string, d string, e string, f string"), "abcdef")
    assert [t for _, t in typed.dtypes] == ["int", "double", "string", "bigint", "string", "string"]


def test_load_from_csv_names_the_missing_file(spark, scratch):
    with pytest.raises(FileNotFoundError, match="constructors"):
        jobs.load_gold_table(spark, str(scratch / "nothing-here"), "results")


def test_lap_queries_shuffle_the_lap_table_once(spark, sf_small):
    for job in (jobs.lap_position_changes, jobs.rolling_lap_pace, jobs.lap_time_outliers):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1, job.__name__
