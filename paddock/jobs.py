"""Runnable jobs: each takes a Spark session and the folder that holds the
source tables, and returns the job's result as a DataFrame.

Jobs read the source tables, bring them to their silver form in the same plan
(no intermediate write unless the job's purpose is to store a table), and call
the operators and plans of this package. The folder may hold Parquet or CSV files.
Jobs that store tables take the namespace to store them in; without one they make a
new one, so runs side by side never share tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalar import USA_VARIANTS, canonicalize, full_name, millis_to_seconds, to_int
from paddock.plans import gold as gold_plan
from paddock.plans import (
    discovery,
    laps,
    maintenance,
    models,
    names,
    pits,
    quality,
    questions,
    ratings,
    report,
    season,
    strategy,
)
from paddock.plans import silver as silver_plan
from paddock.sources import bronze
from paddock.sources.catalog import new_namespace, write_table, write_tables

# The season the standing questions are asked about.
QUESTION_YEAR = 2025


def silver_frames(spark: SparkSession, source_dir: str, tables=bronze.SOURCE_TABLES) -> dict[str, DataFrame]:
    return silver_plan.silver_frames(spark, source_dir, tables)


def gold_frames(spark: SparkSession, source_dir: str, tables=gold_plan.GOLD_TABLES) -> dict[str, DataFrame]:
    """Gold tables computed in memory from the source folder (nothing stored)."""
    silver = silver_frames(spark, source_dir, sorted(set().union(*map(gold_plan.inputs, tables))))
    return gold_plan.gold_frames(silver, tables)


# --- silver loads ---------------------------------------------------------------

def store_silver_table(spark: SparkSession, source_dir: str, table: str,
                       namespace: str | None = None) -> DataFrame:
    """Load one source table into ``namespace.table`` (full replace) and return it."""
    namespace = namespace or new_namespace(spark, "silver")
    source = bronze.read_source(spark, source_dir, table, declared=silver_plan.SILVER_TYPES[table])
    return silver_plan.store_silver_frame(spark, source, table, namespace)


def silver_circuits(spark, source_dir):
    return store_silver_table(spark, source_dir, "circuits")


def silver_constructors(spark, source_dir):
    return store_silver_table(spark, source_dir, "constructors")


def silver_drivers(spark, source_dir):
    return store_silver_table(spark, source_dir, "drivers")


def silver_status(spark, source_dir):
    return store_silver_table(spark, source_dir, "status")


def silver_races(spark, source_dir):
    return store_silver_table(spark, source_dir, "races")


def silver_results(spark, source_dir):
    return store_silver_table(spark, source_dir, "results")


def silver_sprint_results(spark, source_dir):
    return store_silver_table(spark, source_dir, "sprint_results")


def silver_qualifying(spark, source_dir):
    return store_silver_table(spark, source_dir, "qualifying")


def silver_lap_times(spark, source_dir):
    return store_silver_table(spark, source_dir, "lap_times")


def silver_pit_stops(spark, source_dir):
    return store_silver_table(spark, source_dir, "pit_stops")


def silver_driver_standings(spark, source_dir):
    return store_silver_table(spark, source_dir, "driver_standings")


def silver_constructor_standings(spark, source_dir):
    return store_silver_table(spark, source_dir, "constructor_standings")


# --- gold tables ----------------------------------------------------------------

def store_gold_table(spark: SparkSession, source_dir: str, table: str,
                     namespace: str | None = None) -> DataFrame:
    """Build one gold table from the source folder, store it (full replace) and return it."""
    silver = silver_frames(spark, source_dir, sorted(gold_plan.inputs(table)))
    return gold_plan.store_gold_table(spark, silver, table, namespace or new_namespace(spark, "gold"))


def load_gold_table(spark: SparkSession, source_dir: str, table: str, silver_namespace: str | None = None,
                    gold_namespace: str | None = None) -> DataFrame:
    """Store the silver tables that one gold table needs, build it from them, store it and return it.

    A missing source file is an error before anything is written.
    """
    needed = sorted(gold_plan.inputs(table))
    sources = {t: bronze.read_source(spark, source_dir, t, declared=silver_plan.SILVER_TYPES[t]) for t in needed}
    silver = silver_namespace or new_namespace(spark, "silver")
    silver_plan.store_silver(spark, sources, silver)
    stored = {t: spark.table(f"{silver}.{t}") for t in needed}
    return gold_plan.store_gold_table(spark, stored, table, gold_namespace or new_namespace(spark, "gold"))


def gold_circuits(spark, source_dir):
    return store_gold_table(spark, source_dir, "circuits")


def gold_constructors(spark, source_dir):
    return store_gold_table(spark, source_dir, "constructors")


def gold_drivers(spark, source_dir):
    return store_gold_table(spark, source_dir, "drivers")


def gold_races(spark, source_dir):
    return store_gold_table(spark, source_dir, "races")


def gold_results(spark, source_dir):
    return store_gold_table(spark, source_dir, "results")


def gold_sprint_results(spark, source_dir):
    return store_gold_table(spark, source_dir, "sprint_results")


def gold_qualifying(spark, source_dir):
    return store_gold_table(spark, source_dir, "qualifying")


def gold_lap_times(spark, source_dir):
    return store_gold_table(spark, source_dir, "lap_times")


def gold_pit_stops(spark, source_dir):
    return store_gold_table(spark, source_dir, "pit_stops")


def gold_driver_standings(spark, source_dir):
    return store_gold_table(spark, source_dir, "driver_standings")


def gold_constructor_standings(spark, source_dir):
    return store_gold_table(spark, source_dir, "constructor_standings")


# --- standing questions ---------------------------------------------------------

def constructor_standings_for_season(spark, source_dir, year=QUESTION_YEAR):
    gold = gold_frames(spark, source_dir, ["constructor_standings"])
    return questions.constructor_standings_for_season(gold["constructor_standings"], year)


def _named_race_question(spark, source_dir, answer, year, race, last):
    silver = silver_frames(spark, source_dir, ["status", "constructors", "drivers", "races", "results"])
    results_gold = gold_plan.gold_frame(silver, "results")
    if race is None:
        race = questions.race_name_by_round(silver["races"], silver["results"], year, last=last)
    return answer(results_gold, race, year)


def race_podium(spark, source_dir, year=QUESTION_YEAR, race=None):
    """Podium of the named race, by default the season's first race that has results."""
    return _named_race_question(spark, source_dir, questions.race_podium, year, race, last=False)


def race_winner_with_podium(spark, source_dir, year=QUESTION_YEAR, race=None):
    """'Who won' the named race, by default the season's last with results, answered with three places."""
    return _named_race_question(spark, source_dir, questions.race_podium, year, race, last=True)


def race_winner(spark, source_dir, year=QUESTION_YEAR, race=None):
    """Winner of the named race, by default the season's first race that has results."""
    return _named_race_question(spark, source_dir, questions.race_winner, year, race, last=False)


def last_race_podium(spark, source_dir):
    silver = silver_frames(spark, source_dir, ["status", "constructors", "drivers", "races", "results"])
    results_gold = gold_plan.gold_frame(silver, "results")
    return questions.last_race_podium(results_gold, silver["races"], silver["results"])


def race_report(spark, source_dir, race, year=QUESTION_YEAR):
    """Every car of the races called ``race``, from qualifying to the flag."""
    tables = ["results", "races", "drivers", "constructors", "qualifying", "lap_times", "pit_stops"]
    return report.race_report(silver_frames(spark, source_dir, tables), race, year)


def race_timeline(spark, source_dir):
    return report.race_timeline(*(silver_frames(spark, source_dir, [t])[t] for t in ("lap_times", "pit_stops", "results")))


def driver_wins_over_years(spark, source_dir, first_year=2016, last_year=QUESTION_YEAR):
    gold = gold_frames(spark, source_dir, ["driver_standings"])
    return questions.driver_wins_over_years(gold["driver_standings"], first_year, last_year)


def driver_wins_in_season(spark, source_dir, year=None):
    gold = gold_frames(spark, source_dir, ["driver_standings"])
    return questions.driver_wins_in_season(gold["driver_standings"], year)


def constructor_champions(spark, source_dir, n=20, last_year=None):
    gold = gold_frames(spark, source_dir, ["constructor_standings"])
    return questions.constructor_champions(gold["constructor_standings"], n, last_year)


def driver_champions(spark, source_dir, n=20, last_year=None):
    gold = gold_frames(spark, source_dir, ["driver_standings"])
    return questions.driver_champions(gold["driver_standings"], n, last_year)


# --- qualifying, results and standings analytics -------------------------------

def _silver(spark, source_dir, *tables):
    frames = silver_frames(spark, source_dir, tables)
    return [frames[t] for t in tables]


def qualifying_best_time(spark, source_dir):
    (q,) = _silver(spark, source_dir, "qualifying")
    return season.qualifying_best_time(q)


def qualifying_gap_to_pole(spark, source_dir):
    (q,) = _silver(spark, source_dir, "qualifying")
    return season.qualifying_gap_to_pole(q)


def pole_positions(spark, source_dir):
    q, races = _silver(spark, source_dir, "qualifying", "races")
    return season.pole_positions(q, races)


def grid_penalties(spark, source_dir):
    results, q = _silver(spark, source_dir, "results", "qualifying")
    return season.grid_penalties(results, q)


def positions_gained(spark, source_dir):
    (results,) = _silver(spark, source_dir, "results")
    return season.positions_gained(results)


def dnf_rate_by_constructor(spark, source_dir):
    results, races = _silver(spark, source_dir, "results", "races")
    return season.dnf_rate_by_constructor(results, races)


def status_breakdown(spark, source_dir):
    results, races, status = _silver(spark, source_dir, "results", "races", "status")
    return season.status_breakdown(results, races, status)


def constructor_points_from_results(spark, source_dir):
    results, races = _silver(spark, source_dir, "results", "races")
    return season.constructor_points_from_results(results, races)


def driver_career_summary(spark, source_dir):
    results, races = _silver(spark, source_dir, "results", "races")
    return season.driver_career_summary(results, races)


def sprint_vs_race(spark, source_dir):
    sprint, results = _silver(spark, source_dir, "sprint_results", "results")
    return season.sprint_vs_race(sprint, results)


def teammate_head_to_head(spark, source_dir):
    results, races = _silver(spark, source_dir, "results", "races")
    return season.teammate_head_to_head(results, races)


def win_streaks(spark, source_dir):
    results, races = _silver(spark, source_dir, "results", "races")
    return season.win_streaks(results, races)


def championship_points_gap(spark, source_dir):
    (ds,) = _silver(spark, source_dir, "driver_standings")
    return season.championship_points_gap(ds)


def standings_before_race(spark, source_dir):
    return season.standings_before_race(*_silver(spark, source_dir, "results", "races", "driver_standings"))


def retirement_patterns(spark, source_dir):
    return season.retirement_patterns(*_silver(spark, source_dir, "results", "races"))


def driver_links(spark, source_dir, start=None):
    """Chains of teammates from the driver ``start``, by default the one with the greatest id."""
    (results,) = _silver(spark, source_dir, "results")
    if start is None:
        start = results.agg(F.max("driverId")).first()[0]
    return season.driver_links(results, start)


def find_names(spark, source_dir, questions):
    """Races and drivers whose names are at most two typing errors from one of ``questions``."""
    asked = spark.createDataFrame([(question,) for question in questions], "asked STRING")
    asked = asked.select(names.composed(names.plain("asked")).alias("asked"))
    return names.find_names(asked, names.known_names(*_silver(spark, source_dir, "races", "drivers")))


def title_decided(spark, source_dir):
    return season.title_decided(*_silver(spark, source_dir, "driver_standings", "races", "results", "sprint_results"))


def standings_reconciliation(spark, source_dir):
    ds, results, races = _silver(spark, source_dir, "driver_standings", "results", "races")
    return season.standings_reconciliation(ds, results, races)


# --- lap analytics ----------------------------------------------------------------

def fastest_lap_per_race(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.fastest_lap_per_race(laps_df)


def circuit_lap_records(spark, source_dir):
    laps_df, races = _silver(spark, source_dir, "lap_times", "races")
    return laps.circuit_lap_records(laps_df, races)


def laps_led(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.laps_led(laps_df)


def lead_changes_per_race(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.lead_changes_per_race(laps_df)


def lap_position_changes(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.lap_position_changes(laps_df)


def gap_to_leader(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.gap_to_leader(laps_df)


def rolling_lap_pace(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.rolling_lap_pace(laps_df)


def lap_time_outliers(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.lap_time_outliers(laps_df)


def approx_lap_time_quantiles(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.approx_lap_time_quantiles(laps_df)


def approx_distinct_drivers_per_circuit(spark, source_dir):
    laps_df, races = _silver(spark, source_dir, "lap_times", "races")
    return laps.approx_distinct_drivers_per_circuit(laps_df, races)


def heavy_lap_drivers(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps.heavy_lap_drivers(laps_df)


def laps_reconciliation(spark, source_dir):
    results, laps_df = _silver(spark, source_dir, "results", "lap_times")
    return quality.laps_reconciliation(results, laps_df)


# --- pit stops --------------------------------------------------------------------

def pit_stop_summary_per_race(spark, source_dir):
    (stops,) = _silver(spark, source_dir, "pit_stops")
    return pits.pit_stop_summary_per_race(stops)


def constructor_pit_stop_median(spark, source_dir):
    stops, results, races = _silver(spark, source_dir, "pit_stops", "results", "races")
    return pits.constructor_pit_stop_median(stops, results, races)


def tyre_stints(spark, source_dir):
    results, stops = _silver(spark, source_dir, "results", "pit_stops")
    return pits.tyre_stints(results, stops)


# --- race strategy ----------------------------------------------------------------

def race_neutralisations(spark, source_dir):
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return strategy.race_neutralisations(laps_df)


def tyre_degradation(spark, source_dir):
    return strategy.tyre_degradation(*_silver(spark, source_dir, "results", "pit_stops", "lap_times"))


def undercuts(spark, source_dir):
    return strategy.undercuts(*_silver(spark, source_dir, "lap_times", "pit_stops"))


def pit_lane_overlaps(spark, source_dir):
    return pits.pit_lane_overlaps(*_silver(spark, source_dir, "pit_stops"))


def pace_changes(spark, source_dir):
    return laps.pace_changes(*_silver(spark, source_dir, "lap_times"))


# --- data quality -----------------------------------------------------------------

# Source tables under the names the source folder gives them.
SOURCE_NAMES = {t: ("statuses" if t == "status" else t) for t in bronze.SOURCE_TABLES}


def referential_integrity_report(spark, source_dir):
    frames = bronze.read_sources(spark, source_dir)
    return quality.referential_integrity_report({SOURCE_NAMES[t]: df for t, df in frames.items()})


def duplicate_rows_report(spark, source_dir):
    frames = bronze.read_sources(spark, source_dir)
    return quality.duplicate_rows_report({SOURCE_NAMES[t]: df for t, df in frames.items()})


def foreign_key_discovery(spark, source_dir):
    frames = bronze.read_sources(spark, source_dir)
    return discovery.foreign_key_discovery({SOURCE_NAMES[t]: df for t, df in frames.items()})


def candidate_keys(spark, source_dir):
    frames = bronze.read_sources(spark, source_dir)
    return discovery.candidate_keys({SOURCE_NAMES[t]: df for t, df in frames.items()})


def column_profile(spark, source_dir):
    frames = bronze.read_sources(spark, source_dir)
    return quality.column_profile({SOURCE_NAMES[t]: df for t, df in frames.items()})


def source_validation_quarantine(spark, source_dir, namespace: str | None = None):
    """Store valid result rows in the silver ``namespace`` and return the others with the reason."""
    frames = bronze.read_sources(
        spark, source_dir, ["results", "sprint_results", "races", "drivers", "constructors", "status"]
    )
    dims = {"races": frames["races"], "drivers": frames["drivers"],
            "constructors": frames["constructors"], "statuses": frames["status"]}
    return quality.load_validated_results(
        spark, {"results": frames["results"], "sprint_results": frames["sprint_results"]}, dims,
        namespace or new_namespace(spark, "silver"),
    )


# --- ad hoc SQL -------------------------------------------------------------------

def sql_over_gold(spark, source_dir, text: str, args: dict | None = None, namespace: str | None = None):
    """Store every gold table of the source folder, then run SQL ``text`` with named parameters on them."""
    namespace = namespace or new_namespace(spark, "gold")
    frames = gold_frames(spark, source_dir, gold_plan.buildable(bronze.SOURCE_TABLES))
    write_tables({f"{namespace}.{table}": frame for table, frame in frames.items()})
    return maintenance.sql_over_gold(spark, text, args, namespace)


# Race wins by the nationality of the winning team. Teams may share a name.
WINS_BY_NATIONALITY_SQL = """
SELECT nationality, count(*) AS wins
FROM results
JOIN (SELECT name, min(nationality) AS nationality FROM constructors GROUP BY name)
  ON name = constructorName
WHERE positionOrder = 1 AND year >= :first_year
GROUP BY nationality
ORDER BY wins DESC, nationality
"""


def wins_by_team_nationality(spark, source_dir, first_year=2016):
    return sql_over_gold(spark, source_dir, WINS_BY_NATIONALITY_SQL, {"first_year": first_year})


# --- ratings, networks and models -------------------------------------------------

def driver_strength_by_season(spark, source_dir):
    results, races = _silver(spark, source_dir, "results", "races")
    return ratings.driver_strength_by_season(results, races)


def teammate_components(spark, source_dir):
    (results,) = _silver(spark, source_dir, "results")
    return season.teammate_components(results)


def podium_model(spark, source_dir):
    results, qualifying, races = _silver(spark, source_dir, "results", "qualifying", "races")
    return models.podium_model(results, qualifying, races)


def lap_time_forecast(spark, source_dir):
    laps_df, stops = _silver(spark, source_dir, "lap_times", "pit_stops")
    return models.lap_time_forecast(laps_df, stops)


def driver_pace_clusters(spark, source_dir):
    laps_df, qualifying, results = _silver(spark, source_dir, "lap_times", "qualifying", "results")
    return models.driver_pace_clusters(laps_df, qualifying, results)


# --- building blocks, each applied to the source tables ----------------------------
# Single Spark calls that the tables and questions above are made of, exposed as
# jobs so each can be run and checked on its own.

def table_scan(spark, source_dir, namespace: str | None = None):
    """Store silver results, then read the stored table back by name."""
    namespace = namespace or new_namespace(spark, "silver")
    store_silver_table(spark, source_dir, "results", namespace)
    return spark.table(f"{namespace}.results")


def table_overwrite(spark, source_dir, namespace: str | None = None):
    """Write silver results to the same table twice; the second write replaces the first."""
    name = f"{namespace or new_namespace(spark, 'silver')}.results"
    for _ in range(2):
        write_table(silver_plan.silver_frame(spark, source_dir, "results"), name)
    return spark.table(name)


def select_alias(spark, source_dir):
    """Keep and rename columns of gold constructor standings."""
    gold = gold_frames(spark, source_dir, ["constructor_standings"])["constructor_standings"]
    return gold.select(F.col("constructor").alias("constructorName"), "position", "points", "race", "date")


def drop_columns(spark, source_dir):
    """Drop the link and short-name columns of circuits; a name that is absent is ignored."""
    (circuits,) = _silver(spark, source_dir, "circuits")
    return circuits.drop("alt", "url", "circuitRef", "not_a_column")


def rename_column(spark, source_dir):
    """Rename the team name column of constructors."""
    (constructors,) = _silver(spark, source_dir, "constructors")
    return constructors.withColumnRenamed("name", "constructor")


def derive_column(spark, source_dir):
    """Append lap time in seconds to silver lap times."""
    (laps_df,) = _silver(spark, source_dir, "lap_times")
    return laps_df.withColumn("seconds", millis_to_seconds("milliseconds"))


def filter_equals(spark, source_dir, year=QUESTION_YEAR):
    """Gold results of one race name and year (the season's first race with results)."""
    silver = silver_frames(spark, source_dir, ["status", "constructors", "drivers", "races", "results"])
    race = questions.race_name_by_round(silver["races"], silver["results"], year)
    results_gold = gold_plan.gold_frame(silver, "results")
    return results_gold.where((F.col("race") == race) & (F.col("year") == year))


def filter_in_list(spark, source_dir):
    """Gold results of the first three places."""
    results_gold = gold_frames(spark, source_dir, ["results"])["results"]
    return results_gold.where(F.col("positionOrder").isin(*questions.PODIUM))


def filter_between(spark, source_dir, first_year=2016, last_year=QUESTION_YEAR):
    """Gold driver standings of a span of seasons, both ends included."""
    ds = gold_frames(spark, source_dir, ["driver_standings"])["driver_standings"]
    return ds.where(F.col("year").between(first_year, last_year))


def filter_greater(spark, source_dir):
    """Gold driver standings rows with at least one win (NULL never passes)."""
    ds = gold_frames(spark, source_dir, ["driver_standings"])["driver_standings"]
    return ds.where(F.col("wins") > 0)


def lookup_join(spark, source_dir):
    """Results with the driver's display name looked up by id."""
    from paddock.operators.relational import lookup

    results, drivers = _silver(spark, source_dir, "results", "drivers")
    return lookup(results.select("resultId", "driverId", "positionOrder"), drivers, "driverId",
                  {"driver": lambda: full_name("forename", "surname")})


def star_denormalize(spark, source_dir):
    """Results with race, driver, team and status lookups chained, ids dropped."""
    return gold_frames(spark, source_dir, ["results"])["results"]


def latest_snapshot(spark, source_dir):
    """Every gold constructor standings row at the greatest standings date."""
    from paddock.operators import relational

    cs = gold_frames(spark, source_dir, ["constructor_standings"])["constructor_standings"]
    return relational.latest_snapshot(cs, "date")


def latest_snapshot_per_group(spark, source_dir):
    """Every gold driver standings row at its season's greatest standings date."""
    from paddock.operators import relational

    ds = gold_frames(spark, source_dir, ["driver_standings"])["driver_standings"]
    return relational.latest_snapshot_per_group(ds, "date", ["year"])


def agg_max(spark, source_dir):
    """The greatest standings date."""
    ds = gold_frames(spark, source_dir, ["driver_standings"])["driver_standings"]
    return ds.agg(F.max("date").alias("date"))


def group_sum(spark, source_dir):
    """Wins summed per driver display name over every standings row."""
    ds = gold_frames(spark, source_dir, ["driver_standings"])["driver_standings"]
    return ds.groupBy("driver").agg(F.sum("wins").cast("bigint").alias("total_wins"))


def group_distinct(spark, source_dir):
    """Distinct gold constructor standings rows, returning a subset of the grouped columns."""
    cs = gold_frames(spark, source_dir, ["constructor_standings"])["constructor_standings"]
    keys = ["date", "constructorStandingsId", "points", "position", "wins", "race", "year", "constructor"]
    return cs.select(*keys).distinct().select("constructor", "position", "points", "race", "date")


def sort_rows(spark, source_dir):
    """Gold results sorted by season (newest first), race and a column not returned."""
    results_gold = gold_frames(spark, source_dir, ["results"])["results"]
    return results_gold.orderBy(F.col("year").desc(), "race", "positionOrder").select("year", "race", "driver")


def canonicalize_values(spark, source_dir):
    """Raw circuit country next to its cleaned form."""
    raw = bronze.read_source(spark, source_dir, "circuits")
    return raw.select("circuitId", F.col("country").alias("raw_country"),
                      canonicalize("country", USA_VARIANTS, "USA").alias("country"))


def full_name_column(spark, source_dir):
    """Driver display names."""
    raw = bronze.read_source(spark, source_dir, "drivers")
    return raw.select("driverId", full_name("forename", "surname").alias("driver"))


def cast_integer(spark, source_dir):
    """Starting grid text of every result next to its integer reading."""
    raw = bronze.read_source(spark, source_dir, "results")
    return raw.select("resultId", F.col("grid").alias("raw_grid"), to_int("grid").alias("grid"))


def millis_to_seconds_column(spark, source_dir):
    """Pit stop durations in seconds."""
    raw = bronze.read_source(spark, source_dir, "pit_stops")
    return raw.select("raceId", "driverId", "stop", "milliseconds",
                      millis_to_seconds("milliseconds").alias("seconds"))


def points_by_grid_position(spark, source_dir):
    results, races = _silver(spark, source_dir, "results", "races")
    return season.points_by_grid_position(results, races)


def overtaking_by_circuit(spark, source_dir):
    results, races = _silver(spark, source_dir, "results", "races")
    return season.overtaking_by_circuit(results, races)
