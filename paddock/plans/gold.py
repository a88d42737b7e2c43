"""Gold layer: denormalised, readable tables built from silver.

Each gold table is a silver fact with its ids replaced by labels from the
dimensions, described as data (:data:`GOLD_SPECS`) and built by one
denormaliser. None filters or aggregates, so each gold table has exactly one
row per silver row when dimension ids are unique; repeated source rows stay
repeated.

The lookups are narrow projections (key plus labels). Spark broadcasts those it
measures as small and shuffles the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalar import full_name, millis_to_seconds
from paddock.operators.relational import Lookup, lookup
from paddock.sources.catalog import ensure_namespace, qualified, write_table, write_tables

# Label sets used by the lookups, by the name of the dimension they read.
RACE = Lookup("races", "raceId", {"race": "name", "year": "year"})
DATED_RACE = Lookup("races", "raceId", {"race": "name", "year": "year", "date": "date"})
DRIVER = Lookup("drivers", "driverId", {"driver": lambda: full_name("forename", "surname")})
CONSTRUCTOR = Lookup("constructors", "constructorId", {"constructor": "name"})
CONSTRUCTOR_NAME = Lookup("constructors", "constructorId", {"constructorName": "name"})
CIRCUIT = Lookup("circuits", "circuitId", {"circuit": "name", "country": "country"})
STATUS = Lookup("status", "statusId", {"status": "status"})

_SESSION_COLUMNS = (
    "fp1_date", "fp1_time", "fp2_date", "fp2_time", "fp3_date", "fp3_time",
    "quali_date", "quali_time", "sprint_date", "sprint_time",
)
_RESULT_DROPS = ("constructorId", "driverId", "raceId", "positionText", "statusId")


@dataclass(frozen=True)
class GoldSpec:
    """How one gold table is made from one silver table."""

    source: str
    lookups: tuple[Lookup, ...] = ()
    derived: dict[str, Callable[[], Column]] = field(default_factory=dict)
    drop: tuple[str, ...] = ()


GOLD_SPECS: dict[str, GoldSpec] = {
    "circuits": GoldSpec("circuits", drop=("alt", "url", "circuitRef")),
    "constructor_results": GoldSpec(
        "constructor_results", (RACE, CONSTRUCTOR), drop=("raceId", "constructorId", "status")
    ),
    "constructor_standings": GoldSpec(
        "constructor_standings", (DATED_RACE, CONSTRUCTOR),
        drop=("raceId", "constructorId", "positionText"),
    ),
    "constructors": GoldSpec("constructors", drop=("constructorRef", "url")),
    "driver_standings": GoldSpec(
        "driver_standings", (DATED_RACE, DRIVER), drop=("raceId", "driverId", "positionText")
    ),
    "drivers": GoldSpec(
        "drivers", derived={"driver": lambda: full_name("forename", "surname")},
        drop=("code", "url", "driverRef", "forename", "surname"),
    ),
    "lap_times": GoldSpec(
        "lap_times", (DATED_RACE, DRIVER), {"seconds": lambda: millis_to_seconds("milliseconds")},
        drop=("driverId", "raceId", "time", "milliseconds"),
    ),
    "pit_stops": GoldSpec(
        "pit_stops", (RACE, DRIVER), {"seconds": lambda: millis_to_seconds("milliseconds")},
        drop=("driverId", "raceId", "milliseconds", "duration"),
    ),
    "qualifying": GoldSpec(
        "qualifying", (RACE, DRIVER, CONSTRUCTOR),
        drop=("constructorId", "driverId", "raceId", "q1", "q2", "q3"),
    ),
    "races": GoldSpec("races", (CIRCUIT,), drop=("circuitId", "raceId", "url", *_SESSION_COLUMNS)),
    "results": GoldSpec("results", (RACE, DRIVER, CONSTRUCTOR_NAME, STATUS), drop=_RESULT_DROPS),
    "seasons": GoldSpec("seasons", drop=("url",)),
    # Built from the sprint rows themselves, never from race results.
    "sprint_results": GoldSpec(
        "sprint_results", (RACE, DRIVER, CONSTRUCTOR_NAME, STATUS), drop=_RESULT_DROPS
    ),
}

GOLD_TABLES = tuple(sorted(GOLD_SPECS))


def inputs(table: str) -> set[str]:
    """The silver tables that a gold table is made from."""
    return {GOLD_SPECS[table].source, *(lk.dimension for lk in GOLD_SPECS[table].lookups)}


def buildable(silver_tables) -> list[str]:
    """The gold tables whose inputs are all among ``silver_tables``."""
    return [table for table in GOLD_TABLES if inputs(table) <= set(silver_tables)]


def gold_frame(silver: dict[str, DataFrame], table: str) -> DataFrame:
    """Build one gold table from a mapping of silver table name to DataFrame."""
    if missing := inputs(table) - silver.keys():
        raise ValueError(f"gold table {table} needs {', '.join(sorted(missing))}")
    spec = GOLD_SPECS[table]
    fact = silver[spec.source]
    # Derived columns read the fact's own columns, so add them before the
    # lookups; move them after the labels at the end.
    for name, expr in spec.derived.items():
        fact = fact.withColumn(name, expr())
    out = fact
    for lk in spec.lookups:
        out = lookup(out, silver[lk.dimension], lk.key, lk.labels, lk.dim_key)
    out = out.drop(*spec.drop)
    if spec.derived:
        rest = [c for c in out.columns if c not in spec.derived]
        out = out.select(*rest, *spec.derived)
    return out


def gold_frames(silver: dict[str, DataFrame], tables=GOLD_TABLES) -> dict[str, DataFrame]:
    """The given gold tables, built lazily."""
    return {t: gold_frame(silver, t) for t in tables}


def store_gold_table(spark: SparkSession, silver: dict[str, DataFrame], table: str,
                     namespace: str, fmt: str | None = None) -> DataFrame:
    """Build one gold table, fully replace ``namespace.table``, and return it as stored."""
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    write_table(gold_frame(silver, table), name, fmt)
    return spark.table(name)


def store_gold(spark: SparkSession, silver_namespace: str, gold_namespace: str, tables=GOLD_TABLES,
               fmt: str | None = None, parallelism: int = 4) -> DataFrame:
    """Build gold tables from the stored silver tables and report them.

    Reads only ``silver_namespace``, which must hold the inputs of all ``tables``.
    Each table is fully replaced, so a rerun changes nothing, and independent
    writes run concurrently. The report has one row per stored table: its name
    without a prefix and its stored row count.
    """
    needed = sorted(set().union(*map(inputs, tables)))
    built = gold_frames({t: spark.table(qualified(silver_namespace, t)) for t in needed}, tables)
    ensure_namespace(spark, gold_namespace)
    names = {table: qualified(gold_namespace, table) for table in built}
    write_tables({names[t]: df for t, df in built.items()}, fmt, parallelism)
    report = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows")
        for table, name in names.items()
    ]
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out


def stored_gold(spark: SparkSession, namespace: str, tables=GOLD_TABLES) -> dict[str, DataFrame]:
    """The stored gold tables of ``namespace`` by name, for answering questions
    without rebuilding gold from the sources."""
    return {t: spark.table(qualified(namespace, t)) for t in tables}
