"""Stored-table maintenance: merges, column drops, refresh and snapshot diffs.

Rows are made up for these tests.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import gold as gold_plan
from paddock.plans import maintenance, questions
from paddock.plans import silver as silver_plan
from paddock.sources import bronze
from paddock.sources.catalog import drop_table_columns, ensure_namespace, write_table

RESULT = "resultId bigint, raceId bigint, driverId bigint, points double"


def test_merge_by_key_updates_inserts_and_is_idempotent(spark, namespace):
    spark.sql(f"CREATE DATABASE {namespace}")
    table = f"{namespace}.results"
    write_table(spark.createDataFrame([(1, 1, 1, 0.0), (2, 1, 2, 0.0), (4, 2, 1, 0.0)], RESULT), table)
    batch = spark.createDataFrame([(2, 1, 2, 18.0), (3, 1, 3, 15.0)], RESULT)
    for _ in range(2):
        maintenance.merge_by_key(spark, table, batch, "resultId")
        rows = sorted(tuple(r) for r in spark.table(table).collect())
        assert rows == [(1, 1, 1, 0.0), (2, 1, 2, 18.0), (3, 1, 3, 15.0), (4, 2, 1, 0.0)]
    leftovers = [t.name for t in spark.catalog.listTables(namespace) if t.name != "results"]
    assert leftovers == []


def test_drop_columns_keeps_rows_and_order(spark, namespace):
    spark.sql(f"CREATE DATABASE {namespace}")
    table = f"{namespace}.standings"
    df = spark.createDataFrame([(1, 10, "1", 3), (1, 10, "1", 3), (2, 11, "E", 0)], "id bigint, raceId bigint, positionText string, wins int")
    write_table(df, table)
    out = drop_table_columns(spark, table, ["positionText"])
    assert out.columns == ["id", "raceId", "wins"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 3), (1, 10, 3), (2, 11, 0)]
    assert [t.name for t in spark.catalog.listTables(namespace)] == ["standings"]


def test_full_refresh_replaces_every_row(spark, sf_small, namespace):
    frames = bronze.read_sources(spark, sf_small)
    results = frames["results"]
    frames["seasons"] = frames["races"].select("year").distinct().withColumn("url", F.lit("\\N"))
    frames["constructor_results"] = results.groupBy("raceId", "constructorId").agg(
        F.sum("points").alias("points")
    ).withColumn("status", F.lit("\\N"))
    old = dict(frames)
    old["results"] = results.where(F.col("resultId") % 10 != 0).unionByName(
        results.where(F.col("resultId") % 10 == 2).withColumn("resultId", -F.col("resultId"))
    )
    silver_ns, gold_ns = f"{namespace}_s", f"{namespace}_g"
    for report in maintenance.full_refresh(spark, old, silver_ns, gold_ns):
        report.collect()
    assert spark.table(f"{gold_ns}.results").where("resultId < 0").count() > 0
    for report in maintenance.full_refresh(spark, frames, silver_ns, gold_ns):
        report.collect()
    stored = spark.table(f"{gold_ns}.results")
    direct = gold_plan.gold_frame(silver_plan.silver_frames(spark, sf_small), "results")
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_write_leaves_folders_of_others_alone(spark, namespace):
    """A folder that another session left where the table would lie keeps its rows."""
    spark.sql(f"CREATE DATABASE {namespace}")
    folder = f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/results"
    spark.createDataFrame([(9, 9, 9, 9.0)], RESULT).write.parquet(folder)
    table = f"{namespace}.results"
    write_table(spark.createDataFrame([(1, 1, 1, 25.0)], RESULT), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 1, 1, 25.0)]
    assert [tuple(r) for r in spark.read.parquet(folder).collect()] == [(9, 9, 9, 9.0)]


def test_failed_write_leaves_the_old_table(spark, namespace):
    spark.sql(f"CREATE DATABASE {namespace}")
    table = f"{namespace}.results"
    old = spark.createDataFrame([(1, 1, 1, 25.0)], RESULT)
    write_table(old, table)
    broken = old.withColumn("points", F.raise_error(F.lit("made-up failure")).cast("double"))
    with pytest.raises(Exception, match="made-up failure"):
        write_table(broken, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 1, 1, 25.0)]


def test_readers_finish_on_the_version_they_began_with(spark, namespace):
    spark.sql(f"CREATE DATABASE {namespace}")
    table = f"{namespace}.results"
    write_table(spark.createDataFrame([(1, 1, 1, 25.0)], RESULT), table)
    reading = spark.table(table)
    reading.schema
    write_table(reading.withColumn("points", F.lit(0.0)), table)  # a table may be replaced from itself
    assert reading.first().points == 25.0 and spark.table(table).first().points == 0.0


def test_refreshes_at_the_same_time_do_not_disturb_each_other(spark, sf_small, namespace):
    """Two threads, in two sessions of one warehouse, replace the same tables."""
    def refresh(session):
        frames = bronze.read_sources(session, sf_small)
        for report in maintenance.full_refresh(session, frames, f"{namespace}_s", f"{namespace}_g"):
            report.collect()

    with ThreadPoolExecutor(2) as pool:
        for done in [pool.submit(refresh, session) for session in (spark, spark.newSession())]:
            done.result()
    direct = gold_plan.gold_frame(silver_plan.silver_frames(spark, sf_small), "results")
    stored = spark.table(f"{namespace}_g.results")
    assert stored.exceptAll(direct).count() == 0 and stored.count() == direct.count()


def test_refresh_refuses_tables_it_has_no_source_for(spark, sf_small, namespace):
    frames = bronze.read_sources(spark, sf_small)
    seasons = frames["races"].select("year").distinct().withColumn("url", F.lit("\\N"))
    names = f"{namespace}_s", f"{namespace}_g"
    maintenance.full_refresh(spark, frames | {"seasons": seasons}, *names)
    with pytest.raises(ValueError, match="no source for seasons"):
        maintenance.full_refresh(spark, frames, *names)


def test_unreadable_source_is_not_a_missing_one(spark, scratch):
    folder = scratch / "unreadable"
    (folder / "seasons.parquet").mkdir(parents=True)  # a folder without any file has no schema
    with pytest.raises(AnalysisException):
        bronze.read_source(spark, str(folder), "seasons")
    with pytest.raises(FileNotFoundError):
        bronze.read_source(spark, str(folder), "circuits")


def test_sql_joins_stored_gold_tables(spark, namespace):
    """Three made-up teams, two of them with one name."""
    spark.sql(f"CREATE DATABASE {namespace}")
    results = [("Red", 1, 2020), ("Red", 1, 2021), ("Blue", 1, 2021), ("Blue", 2, 2021), ("Red", 1, 2010), ("Gone", 1, 2021)]
    write_table(spark.createDataFrame(results, "constructorName string, positionOrder int, year int"), f"{namespace}.results")
    teams = [("Red", "Italian"), ("Blue", "British"), ("Blue", "Dutch")]
    write_table(spark.createDataFrame(teams, "name string, nationality string"), f"{namespace}.constructors")
    out = maintenance.sql_over_gold(spark, jobs.WINS_BY_NATIONALITY_SQL, {"first_year": 2016}, namespace)
    assert [tuple(r) for r in out.collect()] == [("Italian", 2), ("British", 1)]


def test_jobs_read_csv_folders_and_named_races(spark, sf_small, scratch):
    folder = str(scratch / "as-csv")
    for table in ("statuses", "constructors", "drivers", "races", "results"):
        rows = spark.read.parquet(f"{sf_small}/{table}.parquet")
        (rows.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{table}.csv"))
    silver = jobs.silver_frames(spark, sf_small, ["races", "results"])
    race = spark.range(1).select(questions.race_name_by_round(silver["races"], silver["results"], jobs.QUESTION_YEAR)).first()[0]
    named = jobs.race_podium(spark, folder, race=race).collect()
    assert named and named == jobs.race_podium(spark, sf_small).collect()
    assert jobs.race_podium(spark, folder, race="No such race").count() == 0


def test_refresh_of_a_folder_without_optional_tables(spark, sf_small, namespace):
    frames = bronze.read_all_sources(spark, sf_small)
    assert set(frames) == set(bronze.SOURCE_TABLES)
    silver_report, gold_report = maintenance.full_refresh(spark, frames, f"{namespace}_s", f"{namespace}_g")
    assert silver_report.count() == 12
    stored = {r.table_name for r in gold_report.collect()}
    assert stored == set(gold_plan.GOLD_TABLES) - {"seasons", "constructor_results"}


def table_folders(spark, namespace) -> set[str]:
    root = spark.catalog.getDatabase(namespace).locationUri.removeprefix("file:")
    return {folder.name for folder in Path(root).iterdir() if folder.name.startswith("t-")}


def test_dropped_columns_leave_no_files(spark, namespace):
    ensure_namespace(spark, namespace)
    name = f"{namespace}.t"
    write_table(spark.range(5).selectExpr("id", "id * 2 AS secret"), name)
    first = table_folders(spark, namespace)
    left = drop_table_columns(spark, name, ["secret"])
    assert left.columns == ["id"] and left.count() == 5
    assert len(table_folders(spark, namespace)) == 1 and not first & table_folders(spark, namespace)


def test_a_switch_that_broke_off_loses_nothing(spark, namespace):
    ensure_namespace(spark, namespace)
    name = f"{namespace}.t"
    write_table(spark.range(5).toDF("id"), name)
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}__old_0123")
    with pytest.raises(Exception, match="made-up"):
        write_table(spark.range(1).selectExpr("raise_error('made-up failure') AS id"), name)
    write_table(spark.range(7).toDF("id"), name)
    assert spark.table(name).count() == 7
    assert [row.tableName for row in spark.sql(f"SHOW TABLES IN {namespace}").collect()] == ["t"]
