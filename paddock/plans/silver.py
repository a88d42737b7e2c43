"""Silver layer: typed, cleaned copies of the bronze source tables.

Each table is described as data: the Spark type of every known column. One
conformer applies the rules to any table:

* a value that is exactly the missing token ``\\N`` becomes NULL; any other text,
  including empty strings and spaces, is kept as it is;
* a column typed as a number takes the number its text reads as, integers
  truncated toward zero; text that is not a number becomes NULL, never an error;
* columns the spec does not name pass through unchanged (text still loses the
  missing token, and CSV columns are typed by their values), so a newer source file
  with an extra column reaches gold.

Every load is a single narrow projection over the scan: no shuffle, and the
column pruning of later queries reaches the file reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from paddock.functions.scalar import (
    USA_VARIANTS,
    canonicalize,
    missing_to_null,
    to_bigint,
    to_date,
    to_double,
    to_int,
)
from paddock.sources import bronze
from paddock.sources.catalog import ensure_namespace, qualified, write_table, write_tables

_RESULT_TYPES = {
    "resultId": "bigint", "raceId": "bigint", "driverId": "bigint", "constructorId": "bigint",
    "number": "int", "grid": "int", "position": "int", "positionText": "string",
    "positionOrder": "int", "points": "double", "laps": "int", "time": "string",
    "milliseconds": "int", "fastestLap": "int", "rank": "int", "fastestLapTime": "string",
    "fastestLapSpeed": "double", "statusId": "bigint",
}

# Column types of every silver table, in source order.
SILVER_TYPES: dict[str, dict[str, str]] = {
    "circuits": {
        "circuitId": "bigint", "circuitRef": "string", "name": "string", "location": "string",
        "country": "string", "lat": "double", "lng": "double", "alt": "int", "url": "string",
    },
    "constructors": {
        "constructorId": "bigint", "constructorRef": "string", "name": "string",
        "nationality": "string", "url": "string",
    },
    "drivers": {
        "driverId": "bigint", "driverRef": "string", "number": "int", "code": "string",
        "forename": "string", "surname": "string", "dob": "date", "nationality": "string",
        "url": "string",
    },
    "status": {"statusId": "bigint", "status": "string"},
    "races": {
        "raceId": "bigint", "year": "int", "round": "int", "circuitId": "bigint", "name": "string",
        "date": "date", "time": "string", "url": "string",
        "fp1_date": "date", "fp1_time": "string", "fp2_date": "date", "fp2_time": "string",
        "fp3_date": "date", "fp3_time": "string", "quali_date": "date", "quali_time": "string",
        "sprint_date": "date", "sprint_time": "string",
    },
    "results": dict(_RESULT_TYPES),
    "sprint_results": dict(_RESULT_TYPES),
    "qualifying": {
        "qualifyId": "bigint", "raceId": "bigint", "driverId": "bigint", "constructorId": "bigint",
        "number": "int", "position": "int", "q1": "string", "q2": "string", "q3": "string",
    },
    "lap_times": {
        "raceId": "bigint", "driverId": "bigint", "lap": "int", "position": "int",
        "time": "string", "milliseconds": "int",
    },
    "pit_stops": {
        "raceId": "bigint", "driverId": "bigint", "stop": "int", "lap": "int",
        "time": "string", "duration": "string", "milliseconds": "int",
    },
    "driver_standings": {
        "driverStandingsId": "bigint", "raceId": "bigint", "driverId": "bigint",
        "points": "double", "position": "int", "positionText": "string", "wins": "int",
    },
    "constructor_standings": {
        "constructorStandingsId": "bigint", "raceId": "bigint", "constructorId": "bigint",
        "points": "double", "position": "int", "positionText": "string", "wins": "int",
    },
    "seasons": {"year": "int", "url": "string"},
    "constructor_results": {
        "constructorResultsId": "bigint", "raceId": "bigint", "constructorId": "bigint",
        "points": "double", "status": "string",
    },
}

# All fourteen silver tables, in the order the load stores them.
SILVER_TABLES = (
    "circuits", "constructor_results", "constructor_standings", "constructors",
    "driver_standings", "drivers", "lap_times", "pit_stops", "qualifying", "races",
    "results", "seasons", "sprint_results", "status",
)

# The large facts and the calendar, bucketed by race when stored with buckets:
# every lap, stop, result and qualifying query groups or joins on the race
# first, so a shared bucketing lets them read stored silver, and join the
# calendar, without a shuffle.
BUCKET_COLUMNS = {
    "races": ("raceId",),
    "lap_times": ("raceId",),
    "pit_stops": ("raceId",),
    "results": ("raceId",),
    "sprint_results": ("raceId",),
    "qualifying": ("raceId",),
}

_CONVERTERS = {"int": to_int, "bigint": to_bigint, "double": to_double, "date": to_date}
_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _typed(field, target: str | None):
    c = F.col(f"`{field.name}`")
    source = field.dataType.simpleString()
    if target is None:
        return missing_to_null(c) if isinstance(field.dataType, StringType) else c
    if source == target:
        return missing_to_null(c) if target == "string" else c
    if target == "string":
        return missing_to_null(c.cast("string"))
    if target == "date" and isinstance(field.dataType, DateType):
        return c
    if source in _NUMERIC and target != "date":
        # A number to another number: truncation toward zero, NULL on overflow.
        return c.try_cast(target)
    return _CONVERTERS[target](c)


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Apply the silver typing rules to ``df``, keeping its column order."""
    return df.select(*[_typed(f, types.get(f.name)).alias(f.name) for f in df.schema.fields])


def load_silver(bronze_df: DataFrame, table: str) -> DataFrame:
    """The silver form of one bronze table."""
    df = conform(bronze_df, SILVER_TYPES.get(table, {}))
    if table == "circuits" and "country" in df.columns:
        df = df.withColumn("country", canonicalize("country", USA_VARIANTS, "USA"))
    return df


def silver_frame(spark: SparkSession, source_dir: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read one bronze table from ``source_dir`` and return its silver form, lazily."""
    return load_silver(bronze.read_source(spark, source_dir, table, fmt, SILVER_TYPES[table]), table)


def silver_frames(spark: SparkSession, source_dir: str, tables=bronze.SOURCE_TABLES,
                  fmt: str | None = None) -> dict[str, DataFrame]:
    return {t: silver_frame(spark, source_dir, t, fmt) for t in tables}


def store_silver(spark: SparkSession, bronze_tables: dict[str, DataFrame], namespace: str,
                 fmt: str | None = None, parallelism: int = 4, buckets: int | None = None) -> DataFrame:
    """Load every given bronze table into ``namespace`` and report what was stored.

    Each table is fully replaced; independent writes run concurrently. With
    ``buckets``, the large facts are bucketed by race (:data:`BUCKET_COLUMNS`);
    size the count so one bucket of the lap table fits a task comfortably.
    The report has one row per stored table with its stored row count and
    number of columns, computed from the stored tables when the report is read.
    """
    ensure_namespace(spark, namespace)
    names = {table: qualified(namespace, table) for table in bronze_tables}
    bucketing = {names[t]: cols for t, cols in BUCKET_COLUMNS.items() if t in names}
    write_tables({names[t]: load_silver(df, t) for t, df in bronze_tables.items()}, fmt, parallelism,
                 bucketing, buckets)
    report = []
    for table, name in names.items():
        stored = spark.table(name)
        report.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"),
                "rows",
                F.lit(len(stored.columns)).cast("int").alias("columns"),
            )
        )
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out


def store_silver_frame(spark: SparkSession, bronze_df: DataFrame, table: str, namespace: str,
                       fmt: str | None = None) -> DataFrame:
    """Load one bronze DataFrame into ``namespace.table`` (full replace) and return it."""
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    write_table(load_silver(bronze_df, table), name, fmt)
    return spark.table(name)
