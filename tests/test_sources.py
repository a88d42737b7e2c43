"""Source formats: a CSV copy of the source tables loads to the same silver
tables as the Parquet copy."""

from __future__ import annotations

import uuid

import pytest

from paddock.plans import silver as silver_plan
from paddock.sources import bronze


@pytest.fixture(scope="module")
def csv_dir(spark, scratch, sf_small):
    out = scratch / f"csv-{uuid.uuid4().hex[:8]}"
    for table, df in bronze.read_sources(spark, sf_small).items():
        name = bronze.FILE_NAMES.get(table, (table,))[0]
        (df.coalesce(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(out / f"{name}.csv")))
    return str(out)


@pytest.mark.parametrize("table", bronze.SOURCE_TABLES)
def test_csv_and_parquet_sources_give_the_same_silver(spark, sf_small, csv_dir, table):
    from_parquet = silver_plan.silver_frame(spark, sf_small, table)
    from_csv = silver_plan.silver_frame(spark, csv_dir, table, fmt="csv")
    assert from_csv.columns == from_parquet.columns
    assert from_csv.dtypes == from_parquet.dtypes
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0


def test_csv_text_is_not_inferred(spark, csv_dir):
    raw = bronze.read_source(spark, csv_dir, "pit_stops", fmt="csv")
    assert all(t == "string" for _, t in raw.dtypes)
    typed = silver_plan.load_silver(raw, "pit_stops")
    assert dict(typed.dtypes) == {
        "raceId": "bigint", "driverId": "bigint", "stop": "int", "lap": "int",
        "time": "string", "duration": "string", "milliseconds": "int",
    }


def test_missing_source_is_reported(spark, csv_dir):
    with pytest.raises(FileNotFoundError):
        bronze.read_source(spark, csv_dir, "seasons", fmt="csv")


def test_large_csv_files_are_read_by_several_tasks(spark, scratch):
    path = str(scratch / f"csv-{uuid.uuid4().hex[:8]}" / "lap_times.csv")
    laps = spark.range(60_000).selectExpr("id AS raceId", "id % 20 AS driverId", "'1:30.000' AS time")
    laps.coalesce(1).write.option("header", True).csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        folder = path.rsplit("/", 1)[0]
        split = bronze.read_source(spark, folder, "lap_times", multi_line=False)
        assert split.rdd.getNumPartitions() > 3
        assert bronze.read_source(spark, folder, "lap_times").rdd.getNumPartitions() == 1
        assert split.exceptAll(laps.select([laps[c].cast("string") for c in laps.columns])).isEmpty() and split.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_types_and_missing_values(spark, scratch):
    """Quoted line breaks, doubled quotes, blanks and the missing token, with and without naming the token."""
    folder = scratch / f"csv-{uuid.uuid4().hex[:8]}"
    folder.mkdir()
    (folder / "results.csv").write_text('resultId,grid,time\n1,3,"two\nlines"\n2,\\N,"say ""hi"""\n3,4," "\n', encoding="utf-8")
    named = bronze.read_csv(spark, f"{folder}/results.csv", infer_schema=True)
    assert dict(named.dtypes) == {"resultId": "int", "grid": "int", "time": "string"}
    assert [tuple(row) for row in named.collect()] == [(1, 3, "two\nlines"), (2, None, 'say "hi"'), (3, 4, " ")]
    plain = bronze.read_csv(spark, f"{folder}/results.csv", null_token=None, infer_schema=True)
    assert dict(plain.dtypes)["grid"] == "string" and [row.grid for row in plain.collect()] == ["3", "\\N", "4"]
