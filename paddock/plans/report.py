"""The story of a race: every car from qualifying to the flag, and what happened lap by lap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalar import full_name
from paddock.operators.relational import lookup
from paddock.plans.laps import race_laps
from paddock.plans.pits import distinct_stops


def name_key(name: str | Column) -> Column:
    """A name for comparing: lower case, single inner spaces, and composed like decomposed accents."""
    name = F.lit(name) if isinstance(name, str) else name
    return F.collate(F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " "))), "UNICODE")


def race_report(silver: dict[str, DataFrame], name: str, year: int) -> DataFrame:
    """One row per car of the races called ``name`` in ``year``; several races may share a name.

    ``silver`` holds results, races, drivers, constructors, qualifying, lap_times and
    pit_stops. A car without qualifying or laps has NULL there, and zero laps led and stops.
    """

    asked = (F.col("year") == year) & (name_key(F.col("name")) == name_key(name))
    races = silver["races"].where(asked).select("raceId", "date")

    def of_races(table: str) -> DataFrame:
        return silver[table].join(races.select("raceId"), "raceId", "left_semi")

    car = ["raceId", "driverId"]
    grid = of_races("qualifying").groupBy(*car).agg(F.min("position").alias("qualifying_position"))
    laps = race_laps(of_races("lap_times")).groupBy(*car).agg(
        F.count(F.when(F.col("position") == 1, 1)).alias("laps_led"), F.min("milliseconds").alias("best_lap_ms")
    )
    stops = distinct_stops(of_races("pit_stops"), ("milliseconds",)).groupBy(*car).agg(
        F.count(F.lit(1)).alias("pit_stops"), F.sum("milliseconds").alias("pit_ms")
    )
    cars = silver["results"].join(races, "raceId")
    cars = lookup(cars, silver["drivers"], "driverId", {"driver": lambda: full_name("forename", "surname")})
    cars = lookup(cars, silver["constructors"], "constructorId", {"constructorName": "name"})
    for part in (grid, laps, stops):
        cars = cars.join(part, car, "left")
    return cars.select(
        "resultId", "date", "driver", "constructorName", "qualifying_position", "grid", "positionOrder", "points",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c != "best_lap_ms" else F.col(c)
          for c in ("laps_led", "best_lap_ms", "pit_stops", "pit_ms")],
    )


def race_timeline(lap_times: DataFrame, pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Every race's events: who took the ``lead``, set the ``fastest`` lap so far, went to the ``pit``, came to the
    ``finish`` or dropped ``out``.

    ``place`` is the car's running position on that lap, its final one at the finish, and NULL where it dropped out.
    The first lap sets no fastest lap. Laps and stops are shuffled once, by race, and then gathered in a row
    per lap number, so the windows see no more rows than a race has laps.
    """
    on_lap = ["driverId", "position", "milliseconds"]
    stops = pit_stops.select("raceId", "driverId", "lap", F.lit(True).alias("stopped"))
    rows = lap_times.select("raceId", "lap", *on_lap, F.lit(False).alias("stopped")).unionByName(stops, allowMissingColumns=True)
    rows = race_laps(rows, ("position", "milliseconds", "stopped"), cluster=("raceId",))
    field = rows.groupBy("raceId", "lap").agg(
        F.collect_list(F.when(~F.col("stopped"), F.struct(*on_lap))).alias("cars"),
        F.collect_list(F.when(F.col("stopped"), F.struct("driverId"))).alias("stops"),
        F.min("milliseconds").alias("best"),
        F.collect_set(F.when(F.col("position") == 1, F.col("driverId"))).alias("leaders"),
    )
    earlier = Window.partitionBy("raceId").orderBy("lap")
    field = field.withColumn("leaders", F.when(F.size("leaders") > 0, F.col("leaders")))
    field = field.withColumns({
        "before": F.expr("lag(leaders) IGNORE NULLS").over(earlier),
        "record": F.min("best").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
    })

    def event(name: str, driver: Column, place: Column) -> Column:
        return F.struct(F.lit(name).alias("event"), driver.alias("driverId"), place.cast("int").alias("place"))

    def pit(stop: Column) -> Column:
        """The stop with the car's position on that lap, or without one if the car has no such lap."""
        own = F.filter("cars", lambda car: (car["driverId"] == stop["driverId"]) & F.col("raceId").isNotNull() & F.col("lap").isNotNull())
        seen = F.transform(own, lambda car: event("pit", stop["driverId"], car["position"]))
        return F.when(F.size(own) > 0, seen).otherwise(F.array(event("pit", stop["driverId"], F.lit(None))))

    leads = F.transform(F.array_except("leaders", F.coalesce("before", F.array().cast("array<bigint>"))), lambda driver: event("lead", driver, F.lit(1)))
    faster = F.col("raceId").isNotNull() & (F.col("lap") > 1) & (F.col("record").isNull() | (F.col("best") < F.col("record")))
    fastest = F.transform(
        F.filter("cars", lambda car: faster & (car["milliseconds"] == F.col("best"))), lambda car: event("fastest", car["driverId"], car["position"])
    )
    told = F.concat(F.coalesce(leads, F.array()), fastest, F.flatten(F.transform("stops", pit)))
    events = field.select("raceId", "lap", F.inline(told)).select("raceId", "lap", "event", "driverId", "place")

    ends = results.groupBy("raceId", "driverId").agg(F.min_by(F.struct("position", "positionOrder", "laps"), "positionOrder").alias("end"))
    classified = F.col("end.position").isNotNull()
    return events.unionByName(ends.select(
        "raceId", F.col("end.laps").alias("lap"), F.when(classified, "finish").otherwise("out").alias("event"), "driverId",
        F.when(classified, F.col("end.positionOrder")).alias("place"),
    ))
