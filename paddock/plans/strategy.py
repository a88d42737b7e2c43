"""Race strategy over silver laps and pit stops: slowed stretches, tyre wear and undercuts.

Laps and stops are repeated in the sources and count once. All groups are bounded by
the laps and the cars of one race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.laps import race_laps
from paddock.plans.pits import tyre_stints


def race_neutralisations(lap_times: DataFrame, factor: float = 1.25) -> DataFrame:
    """Stretches of each race in which the whole field was slowed, as behind a safety car.

    A lap number is slow when the median time of its cars is more than ``factor`` times
    the race's pace, the median of those medians. ``lost_ms`` is the time above the pace.
    """
    laps = race_laps(lap_times, ("milliseconds",), cluster=("raceId", "lap"))
    field = laps.groupBy("raceId", "lap").agg(F.median("milliseconds").alias("field_ms"))
    race = Window.partitionBy("raceId")
    slow = field.withColumn("pace", F.median("field_ms").over(race)).where(F.col("field_ms") > factor * F.col("pace"))
    # consecutive lap numbers share their distance to the row number
    stretch = F.col("lap") - F.row_number().over(race.orderBy("lap"))
    return slow.withColumn("stretch", stretch).groupBy("raceId", "stretch").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.sum(F.col("field_ms") - F.col("pace")).alias("lost_ms"),
    ).drop("stretch")


def tyre_degradation(results: DataFrame, pit_stops: DataFrame, lap_times: DataFrame,
                     factor: float = 1.125, min_laps: int = 5) -> DataFrame:
    """How much slower each car gets per lap as its tyres age, for each stint.

    ``ms_per_lap`` is the slope of the least-squares line through the stint's usable laps.
    The first lap of the race and laps of more than ``factor`` times the car's median, such
    as pit laps, are not usable; stints with fewer than ``min_laps`` others are left out.
    """
    car = ["raceId", "driverId"]
    median = F.median("milliseconds").over(Window.partitionBy(*car))
    usable = race_laps(lap_times, ("milliseconds",)).withColumn("median_ms", median).where(
        (F.col("lap") > 1) & (F.col("milliseconds") <= factor * F.col("median_ms"))
    )
    stints = tyre_stints(results, pit_stops).drop("laps")
    placed = usable.join(stints, car).where(F.col("lap").between(F.col("start_lap"), F.col("end_lap")))
    return placed.groupBy(*car, "stint").agg(
        F.count(F.lit(1)).alias("laps_used"),
        F.round(F.regr_slope("milliseconds", "lap"), 9).alias("ms_per_lap"),
    ).where(F.col("laps_used") >= min_laps)


def undercuts(lap_times: DataFrame, pit_stops: DataFrame, answer_laps: int = 5) -> DataFrame:
    """Every attempt to pass the car one place ahead by pitting before it, and whether it worked.

    The rival ahead must answer with a stop of its own within ``answer_laps`` laps. The
    attempt is judged at the end of the lap after that stop, which both cars must complete.
    """
    car = ["raceId", "driverId"]
    laps = lap_times.where(F.col("lap").isNotNull())
    places = laps.groupBy(*car).agg(F.map_from_entries(F.collect_set(F.struct("lap", "position"))).alias("places"))
    stops = pit_stops.where(F.col("lap").isNotNull()).groupBy(*car).agg(F.collect_set("lap").alias("stops"))
    cars = places.join(stops, car)

    attempts = cars.select(*car, "places", F.explode("stops").alias("lap"))
    attempts = attempts.withColumn("ahead", F.try_element_at("places", F.col("lap") - 1) - 1)
    # the cars' places at the end of the lap before; copies collapse before the shuffle
    ahead = laps.select(
        "raceId", F.col("driverId").alias("rivalId"), (F.col("lap") + 1).alias("lap"), F.col("position").alias("ahead")
    ).distinct()
    rivals = cars.select(
        "raceId", F.col("driverId").alias("rivalId"), F.col("places").alias("rival_places"), F.col("stops").alias("rival_stops")
    )
    met = attempts.join(ahead, ["raceId", "lap", "ahead"]).join(rivals, ["raceId", "rivalId"])
    answer = F.array_min(F.filter("rival_stops", lambda stop: stop > F.col("lap")))
    judged = met.where(~F.array_contains("rival_stops", F.col("lap"))).withColumn("rival_lap", answer).where(
        F.col("rival_lap") <= F.col("lap") + answer_laps
    )
    own, other = (F.try_element_at(column, F.col("rival_lap") + 1) for column in ("places", "rival_places"))
    return judged.select(*car, "rivalId", "lap", "rival_lap", (own < other).alias("succeeded")).where(
        F.col("succeeded").isNotNull()
    )
