"""Answers to the standing questions about a championship, over gold tables.

Years and race names are arguments, never hard-coded. Parameters that depend
on the data (the latest season, the race of a given round) are expressed as
scalar subqueries, so Spark computes them inside the same plan and no value
makes a round trip through the driver.

Standings are season-to-date running totals, so only a season's final
snapshot may be summed: the snapshot is every row at the greatest standings
date of that season, found before any other filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.relational import latest_snapshot, latest_snapshot_per_group

PODIUM = (1, 2, 3)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def constructor_standings_for_season(constructor_standings: DataFrame, year) -> DataFrame:
    """Constructor standings of ``year`` as of that season's latest standings date.

    Every row at that date counts (several races can share it); rows identical
    in every stored column are shown once.
    """
    season = constructor_standings.where(F.col("year") == _lit(year))
    keys = ["date", "constructorStandingsId", "points", "position", "wins", "race", "year", "constructor"]
    latest = latest_snapshot(season, "date").dropDuplicates(keys)
    return latest.orderBy(
        F.col("position").asc_nulls_first(), F.col("constructor").asc_nulls_first(),
        "points", "race", "date",
    ).select(
        F.col("constructor").alias("constructorName"), "position", "points", "race", "date"
    )


def race_podium(results: DataFrame, race, year) -> DataFrame:
    """First three classified places of race ``race`` in ``year``, with team.

    Filters on ``positionOrder``, so an unclassified third car still appears
    with a NULL position. All races sharing the name in that year contribute.
    """
    rows = results.where(
        (F.col("race") == _lit(race)) & (F.col("year") == _lit(year))
        & F.col("positionOrder").isin(*PODIUM)
    )
    return rows.orderBy("positionOrder", F.col("driver").asc_nulls_first()).select(
        "driver", "position", "constructorName"
    )


def race_winner(results: DataFrame, race, year) -> DataFrame:
    """The winner of race ``race`` in ``year``: one row per race sharing the name."""
    rows = results.where(
        (F.col("race") == _lit(race)) & (F.col("year") == _lit(year))
        & (F.col("positionOrder") == 1)
    )
    return rows.orderBy(F.col("driver").asc_nulls_first(), "constructorName").select(
        "driver", "position", "constructorName"
    )


def race_name_by_round(races: DataFrame, results: DataFrame, year, last: bool = False) -> Column:
    """Scalar subquery: the name of the ``year`` race with the smallest (or
    greatest) raceId among races that have results."""
    run = races.where(F.col("year") == _lit(year)).join(
        results.select("raceId"), "raceId", "left_semi"
    )
    pick = F.max_by("name", "raceId") if last else F.min_by("name", "raceId")
    return run.agg(pick).scalar()


def last_race_podium(results_gold: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Podium of the most recent race that has results.

    The latest date is taken among races with at least one result row, so
    calendar entries that were never run are ignored. Gold results carry no
    race id, so the podium is matched on race name and year.
    """
    run = races.join(results.select("raceId"), "raceId", "left_semi")
    targets = latest_snapshot(run, "date").select(
        F.col("name").alias("race"), F.col("year")
    ).distinct()
    rows = results_gold.where(F.col("positionOrder").isin(*PODIUM)).join(
        targets, ["race", "year"], "left_semi"
    )
    return rows.orderBy(
        F.col("race").asc_nulls_first(), "positionOrder", F.col("driver").asc_nulls_first()
    ).select("race", "year", "driver", "position", "constructorName")


def driver_wins_over_years(driver_standings: DataFrame, first_year, last_year) -> DataFrame:
    """Race wins per driver name over ``first_year``..``last_year``, from each
    season's final standings snapshot."""
    span = driver_standings.where(F.col("year").between(_lit(first_year), _lit(last_year)))
    final = latest_snapshot_per_group(span, "date", ["year"])
    wins = (
        final.where(F.col("wins") > 0)
        .groupBy("driver")
        .agg(F.sum("wins").cast("bigint").alias("total_wins"))
    )
    return wins.orderBy(F.col("total_wins").desc(), F.col("driver").asc_nulls_first())


def driver_wins_in_season(driver_standings: DataFrame, year=None) -> DataFrame:
    """Race wins per driver in one season; by default the latest season in the
    standings (never the clock)."""
    if year is None:
        year = driver_standings.agg(F.max("year")).scalar()
    return driver_wins_over_years(driver_standings, year, year)


def _season_leaders(standings: DataFrame, n: int, last_year) -> DataFrame:
    """Rows in first place at each season's final standings date, for the last
    ``n`` seasons up to ``last_year`` (by default the latest season present)."""
    if last_year is None:
        last_year = standings.agg(F.max("year")).scalar()
    last = _lit(last_year)
    span = standings.where(F.col("year").between(last - F.lit(n - 1), last))
    final = latest_snapshot_per_group(span, "date", ["year"])
    return final.where(F.col("position") == 1)


def constructor_champions(constructor_standings: DataFrame, n: int = 20, last_year=None) -> DataFrame:
    """Leading constructor of each of the last ``n`` seasons from each season's
    final standings; an unfinished season reports its current leader."""
    leaders = _season_leaders(constructor_standings, n, last_year)
    return (
        leaders.select("year", F.col("constructor").alias("constructorName"), "points", "wins")
        .distinct()
        .orderBy(F.col("year").desc(), F.col("constructorName").asc_nulls_first(), "points", "wins")
    )


def driver_champions(driver_standings: DataFrame, n: int = 20, last_year=None) -> DataFrame:
    """Leading driver of each of the last ``n`` seasons from each season's final standings."""
    leaders = _season_leaders(driver_standings, n, last_year)
    return (
        leaders.select("year", "driver", "points", "wins")
        .distinct()
        .orderBy(F.col("year").desc(), F.col("driver").asc_nulls_first(), "points", "wins")
    )
