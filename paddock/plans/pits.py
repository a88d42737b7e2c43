"""Pit stop analytics over silver pit stops and results.

Pit stop sources repeat some rows exactly; every query counts a stop once per
(raceId, driverId, stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.stats import exact_median

STOP_KEY = ("raceId", "driverId", "stop")


def distinct_stops(pit_stops: DataFrame, columns=("lap", "milliseconds")) -> DataFrame:
    """One row per (raceId, driverId, stop); repeated rows are exact copies."""
    return pit_stops.groupBy(*STOP_KEY).agg(*[F.min(c).alias(c) for c in columns])


def pit_stop_summary_per_race(pit_stops: DataFrame) -> DataFrame:
    """Stop count, cars and duration statistics per race, stoppages included."""
    stops = distinct_stops(pit_stops, ("milliseconds",))
    return stops.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("stops"),
        F.countDistinct("driverId").alias("cars"),
        F.avg("milliseconds").alias("avg_ms"),
        F.min("milliseconds").alias("min_ms"),
        F.max("milliseconds").alias("max_ms"),
    )


def constructor_pit_stop_median(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Median stop time per team and season.

    A stop belongs to every distinct team the driver raced for in that race.
    The median is exact and computed from per-value counts, so a team-season
    with millions of stops is never gathered into one buffer.
    """
    stops = distinct_stops(pit_stops, ("milliseconds",))
    teams = results.select("raceId", "driverId", "constructorId").distinct()
    placed = stops.join(teams, ["raceId", "driverId"]).join(races.select("raceId", "year"), "raceId")
    counts = placed.groupBy("year", "constructorId").agg(F.count(F.lit(1)).alias("stops"))
    medians = exact_median(placed, ["year", "constructorId"], "milliseconds", "median_ms")
    return counts.join(medians, ["year", "constructorId"], "left").select(
        "year", "constructorId", "stops", "median_ms"
    )


def tyre_stints(results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops for every car that completed laps.

    Stint ends are the distinct stop laps below the car's completed laps plus
    the final lap; each stint starts one lap after the previous end.
    """
    cars = results.where(F.col("laps") > 0).groupBy("raceId", "driverId").agg(F.max("laps").alias("laps"))
    stop_laps = pit_stops.select("raceId", "driverId", F.col("lap").alias("end_lap")).distinct()
    inner_ends = stop_laps.join(cars, ["raceId", "driverId"]).where(
        F.col("end_lap") < F.col("laps")
    ).select("raceId", "driverId", "end_lap")
    ends = inner_ends.unionByName(cars.select("raceId", "driverId", F.col("laps").alias("end_lap")))
    w = Window.partitionBy("raceId", "driverId").orderBy("end_lap")
    stints = ends.select(
        "raceId", "driverId",
        F.row_number().over(w).cast("int").alias("stint"),
        (F.coalesce(F.lag("end_lap").over(w), F.lit(0)) + 1).cast("int").alias("start_lap"),
        F.col("end_lap").cast("int").alias("end_lap"),
    )
    return stints.withColumn("laps", (F.col("end_lap") - F.col("start_lap") + 1).cast("int"))


#: Time of day as HH:MM:SS.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def pit_lane_overlaps(pit_stops: DataFrame, slice_ms: int = 60_000) -> DataFrame:
    """Pairs of stops by different drivers of a race that were in the pit lane at the same time.

    The day is cut into slices. A stop is entered in every slice it touches and looked up in the slice it begins in, so each
    pair meets once, where the later of the two begins, and stops far apart never meet. Stops without a valid
    time of day are left out.
    """
    stops = distinct_stops(pit_stops, ("time", "milliseconds")).where(F.col("time").rlike(CLOCK_TIME) & (F.col("milliseconds") > 0))
    hours, minutes, seconds = (F.regexp_extract("time", CLOCK_TIME, n).cast("bigint") for n in (1, 2, 3))
    begin = ((hours * 60 + minutes) * 60 + seconds) * 1000
    stop = stops.select("raceId", F.struct(begin.alias("begin"), "driverId", "stop", (begin + F.col("milliseconds")).alias("end")).alias("s"))
    first = F.floor(F.col("s.begin") / slice_ms)
    earlier = stop.select("raceId", F.col("s").alias("a"), F.explode(F.sequence(first, F.floor((F.col("s.end") - 1) / slice_ms))).alias("slice"))
    later = stop.select("raceId", F.col("s").alias("b"), first.alias("slice"))
    pairs = earlier.join(later, ["raceId", "slice"]).where(
        "(a.begin, a.driverId) < (b.begin, b.driverId) AND b.begin < a.end AND a.driverId != b.driverId"
    )
    swapped = F.col("a.driverId") > F.col("b.driverId")
    low, high = F.when(swapped, F.col("b")).otherwise(F.col("a")), F.when(swapped, F.col("a")).otherwise(F.col("b"))
    return pairs.select(
        "raceId", low["driverId"].alias("driverId"), low["stop"].alias("stop"), high["driverId"].alias("rivalId"), high["stop"].alias("rival_stop"),
        (F.least("a.end", "b.end") - F.col("b.begin")).alias("overlap_ms"),
    )
