"""Physical plan checks: no Python in the hot path, no cartesian products,
filters pushed into scans, and one shuffle for the per-race lap windows."""

from __future__ import annotations

import pytest

from paddock import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PLAN_JOBS = [
    "gold_results", "constructor_standings_for_season", "race_podium", "driver_wins_over_years",
    "last_race_podium", "constructor_champions", "qualifying_gap_to_pole", "grid_penalties",
    "teammate_head_to_head", "win_streaks", "championship_points_gap", "standings_reconciliation",
    "fastest_lap_per_race", "circuit_lap_records", "lead_changes_per_race", "lap_position_changes",
    "gap_to_leader", "rolling_lap_pace", "lap_time_outliers", "approx_lap_time_quantiles",
    "heavy_lap_drivers", "constructor_pit_stop_median", "tyre_stints", "referential_integrity_report",
    "driver_strength_by_season",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_cartesian(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_question_filters_reach_the_scan(spark, sf_small):
    text = plan(jobs.race_podium(spark, sf_small))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2025)" in text
    assert "In(positionOrder, [1,2,3])" in text


def test_projection_is_pruned_at_the_scan(spark, sf_small):
    text = plan(jobs.laps_led(spark, sf_small))
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,position:int>" in text


def test_lap_copies_collapse_before_the_shuffle(spark, sf_small):
    for name in ("gap_to_leader", "rolling_lap_pace", "lap_position_changes", "fastest_lap_per_race",
                 "circuit_lap_records", "approx_lap_time_quantiles"):
        lines = plan(getattr(jobs, name)(spark, sf_small)).splitlines()
        scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "lap_times" in line]
        assert scans, name
        for i in scans:
            above = lines[:i]
            exchange = max(j for j, line in enumerate(above) if "Exchange" in line)
            assert any("partial_" in line for line in above[exchange:]), name


def test_bucketed_facts_join_the_calendar_without_a_shuffle(spark, sf_small, namespace):
    from paddock.plans import gold as gold_plan
    from paddock.plans import silver as silver_plan
    from paddock.sources import bronze

    frames = bronze.read_sources(spark, sf_small, ["lap_times", "races", "drivers"])
    silver_plan.store_silver(spark, frames, namespace, buckets=8).collect()
    silver = {t: spark.table(f"{namespace}.{t}") for t in frames}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(gold_plan.gold_frame(silver, "lap_times"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Only the drivers lookup shuffles (both of its sides); the lap table meets
    # the calendar bucket by bucket.
    assert "SortMergeJoin [raceId" in text
    assert text.count("Exchange hashpartitioning") == 2
    assert text.count("Exchange hashpartitioning(driverId") == 1
