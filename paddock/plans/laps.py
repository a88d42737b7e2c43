"""Lap-time analytics over silver lap times.

The lap table is by far the largest (about 600 rows per race), and its source
holds exact duplicate rows. Every query first reduces it to one row per
(raceId, driverId, lap) with :func:`race_laps`, an aggregate whose partial
step runs before the shuffle: copies collapse on the map side, so even a lap
row repeated a billion times costs each mapper one row. The laps come out
clustered by car, or by lap number, so the windows and groups that follow need no
second shuffle. Their groups are bounded by the length and field of one race.
No window ever partitions by driver alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from statistics import median

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAP_KEY = ("raceId", "driverId", "lap")


def race_laps(lap_times: DataFrame, columns=("position", "milliseconds"), cluster=("raceId", "driverId")) -> DataFrame:
    """One row per (raceId, driverId, lap), clustered by the key columns ``cluster``.

    Rows sharing the key are exact copies in the source.
    """
    rest = [c for c in LAP_KEY if c not in cluster]
    groups = lap_times.groupBy(*cluster).agg(F.collect_set(F.struct(*rest, *columns)).alias("laps"))
    return groups.select(*cluster, F.inline("laps")).select(*LAP_KEY, *columns)


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """The fastest lap of each race and every car that set it (ties all appear).

    Copies change neither a minimum nor the set of laps that equal it, so the
    minimum comes straight from the source rows (map-side partial aggregate)
    and only the few laps matching it are deduplicated.
    """
    laps = lap_times.select(*LAP_KEY, "milliseconds")
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    hits = laps.join(best, ["raceId", "milliseconds"], "left_semi")
    return race_laps(hits, ("milliseconds",))


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest lap ever timed at each circuit, with race, year, driver and lap.

    A circuit record is necessarily some race's fastest lap, so only the
    per-race minimum (one row per race) meets the calendar; the lap table is
    read once for the minimum and once to pick the laps equal to a record,
    and only those few laps are deduplicated.
    """
    laps = lap_times.select(*LAP_KEY, "milliseconds")
    per_race = laps.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    placed = per_race.join(races.select("raceId", "circuitId", "year"), "raceId")
    record = placed.groupBy("circuitId").agg(F.min("milliseconds").alias("milliseconds"))
    holders = placed.join(record, ["circuitId", "milliseconds"], "left_semi")
    hits = race_laps(laps.join(holders.select("raceId", "milliseconds"), ["raceId", "milliseconds"], "left_semi"),
                     ("milliseconds",))
    return hits.join(holders, ["raceId", "milliseconds"]).select(
        "circuitId", "raceId", "year", "driverId", "lap", "milliseconds"
    )


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps led (position 1) by each driver in each race."""
    leading = lap_times.where(F.col("position") == 1).select(*LAP_KEY).distinct()
    return leading.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("laps_led"))


def lead_changes_per_race(lap_times: DataFrame) -> DataFrame:
    """How often the lead changed hands in each race.

    The leaders of a lap are the set of drivers in position 1. A change is a
    lap n > 1 where laps n and n-1 both have leaders and the sets differ.
    Only position-1 rows are shuffled; a set per (race, lap) absorbs copies
    and holds at most the cars of one race.
    """
    leaders = (
        lap_times.where(F.col("position") == 1)
        .groupBy("raceId", "lap")
        .agg(F.array_sort(F.collect_set("driverId")).alias("leaders"))
    )
    w = Window.partitionBy("raceId").orderBy("lap")
    changes = leaders.select(
        "raceId",
        ((F.lag("lap").over(w) == F.col("lap") - 1)
         & (F.lag("leaders").over(w) != F.col("leaders"))).alias("changed"),
    )
    per_race = changes.groupBy("raceId").agg(
        F.count(F.when(F.col("changed"), 1)).alias("lead_changes")
    )
    races = lap_times.select("raceId").distinct()
    return races.join(per_race, "raceId", "left").select(
        "raceId", F.coalesce("lead_changes", F.lit(0)).cast("bigint").alias("lead_changes")
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places won and lost on track by each driver, summed over consecutive laps."""
    laps = race_laps(lap_times, ("position",))
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev_pos = F.lag("position").over(w)
    consecutive = (F.lag("lap").over(w) == F.col("lap") - 1) & prev_pos.isNotNull() & F.col("position").isNotNull()
    delta = F.when(consecutive, prev_pos - F.col("position"))
    steps = laps.select("raceId", "driverId", delta.alias("delta"))
    return steps.groupBy("raceId", "driverId").agg(
        F.coalesce(F.sum(F.greatest(F.col("delta"), F.lit(0))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.greatest(-F.col("delta"), F.lit(0))), F.lit(0)).cast("bigint").alias("places_lost"),
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Cumulative race time per car after every lap, and its gap to the fastest
    cumulative time on that lap."""
    laps = race_laps(lap_times, ("milliseconds",))
    w = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = laps.select(
        *LAP_KEY, F.sum(F.col("milliseconds").cast("bigint")).over(w).alias("cumulative_ms")
    )
    best = F.min("cumulative_ms").over(Window.partitionBy("raceId", "lap"))
    return cumulative.select(*LAP_KEY, "cumulative_ms", (F.col("cumulative_ms") - best).alias("gap_ms"))


def rolling_lap_pace(lap_times: DataFrame, window_laps: int = 5) -> DataFrame:
    """Moving average of each driver's lap times over the last ``window_laps``
    lap numbers (missing laps and NULL times are skipped)."""
    laps = race_laps(lap_times, ("milliseconds",))
    w = Window.partitionBy("raceId", "driverId").orderBy("lap").rangeBetween(-(window_laps - 1), 0)
    return laps.select(*LAP_KEY, F.avg("milliseconds").over(w).alias("avg5_ms"))


def lap_time_outliers(lap_times: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps slower than ``factor`` times the driver's median lap in that race."""
    laps = race_laps(lap_times, ("milliseconds",))
    # A (race, driver) group holds at most one row per lap, so the exact
    # median's buffer is bounded by race length.
    median = F.median("milliseconds").over(Window.partitionBy("raceId", "driverId"))
    scored = laps.select(*LAP_KEY, "milliseconds", median.cast("double").alias("median_ms"))
    return scored.where(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))


def approx_lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per race.

    ``percentile_approx`` keeps a bounded-size sketch per race and merges
    partial sketches, with rank error at most 1/``accuracy`` of the count.
    """
    laps = race_laps(lap_times, ("milliseconds",))
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (
        laps.where(F.col("milliseconds").isNotNull())
        .groupBy("raceId")
        .agg(q.alias("q"))
        .select("raceId", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"))
    )


def approx_distinct_drivers_per_circuit(lap_times: DataFrame, races: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct drivers who lapped each circuit (HyperLogLog++).

    Lap rows are first reduced to distinct (raceId, driverId) pairs with a
    partial aggregate, so only about one row per car and race reaches the
    join with the calendar.
    """
    cars = lap_times.select("raceId", "driverId").distinct()
    placed = cars.join(races.select("raceId", "circuitId"), "raceId")
    return placed.groupBy("circuitId").agg(
        F.approx_count_distinct("driverId", rsd).alias("drivers")
    )


def heavy_lap_drivers(lap_times: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Drivers holding at least ``threshold`` of all lap rows (repeats included).

    Counts per driver are exact: a partial aggregate leaves one row per driver
    and task, so the shuffle is tiny however skewed the drivers are. The total
    is a scalar subquery over the same counts.
    """
    counts = lap_times.groupBy("driverId").agg(F.count(F.lit(1)).alias("laps"))
    total = counts.agg(F.sum("laps")).scalar()
    return counts.where(F.col("laps") >= F.lit(threshold) * total).select(
        "driverId", "laps", (F.col("laps") / total).cast("double").alias("share")
    )


def run_spreads(times: np.ndarray) -> np.ndarray:
    """For each car (row of ``times``), the distances of its times ``start`` to ``end`` from their median, added up."""
    cars, n = times.shape
    spreads = np.zeros((cars, n, n), dtype=np.int64)
    # the sorted times of every run of one length; each step makes them one longer
    runs, spread = times[:, :, None], np.zeros((cars, n), dtype=np.int64)
    for length in range(1, n):
        runs, time = runs[:, :-1], times[:, length:]
        # a new time adds its distance from the median, or from the two middle times
        low, high = runs[:, :, (length - 1) // 2], runs[:, :, length // 2]
        spread = spread[:, :-1] + np.maximum(np.maximum(low - time, time - high), 0)
        starts = np.arange(n - length)
        spreads[:, starts, starts + length] = spread
        time = time[:, :, None]
        runs = np.concatenate([
            np.minimum(runs[:, :, :1], time),
            np.minimum(np.maximum(runs[:, :, :-1], time), runs[:, :, 1:]),
            np.maximum(runs[:, :, -1:], time),
        ], axis=2)
    return spreads


def best_runs_of_cars(times: np.ndarray, run_cost: int) -> list[list[int]]:
    """:func:`best_runs` for many cars with equally many laps at once, one per row of ``times``."""
    cars, n = times.shape
    spreads = run_spreads(times)
    # cost, runs and end of the first run for the best answer from each place on
    cost, runs, ends = np.zeros((3, cars, n + 1), dtype=np.int64)
    for start in range(n - 1, -1, -1):
        options = run_cost + spreads[:, start, start:] + cost[:, start + 1 :]
        cost[:, start] = options.min(axis=1)
        fewest = np.where(options == cost[:, start, None], runs[:, start + 1 :], n)
        runs[:, start] = fewest.min(axis=1) + 1
        ends[:, start] = fewest.argmin(axis=1) + start + 1
    answers = []
    for end in ends.tolist():
        cuts = [0]
        while end[cuts[-1]] < n:
            cuts.append(end[cuts[-1]])
        answers.append(cuts)
    return answers


def best_runs(times: list[int], run_cost: int) -> list[int]:
    """Where to cut a list of times into runs of the least total cost; the first cut is 0.

    A run costs ``run_cost`` plus the distances of its times from their median. Of equally good
    answers the one with the fewest runs counts, then the one whose first runs are shortest.
    """
    return best_runs_of_cars(np.array([times], dtype=np.int64), run_cost)[0]


def pace_changes(lap_times: DataFrame, run_cost: int = 20_000) -> DataFrame:
    """The laps at which a car's pace shifted: the starts of all its runs of even laps but the first.

    ``before_ms`` and ``after_ms`` are the median lap times of the two runs. See :func:`best_runs` for how
    a car's laps are divided; a change must save more than ``run_cost`` milliseconds. Cars with equally many laps
    are divided together, a few at a time.
    """

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cars in batches:
            rows = []
            for n, alike in cars.groupby(cars["times"].str.len()):
                together = max(1, 2**18 // n**2)
                for at in range(0, len(alike), together):
                    some = alike.iloc[at : at + together]
                    times = np.stack(some["times"].to_list()).astype(np.int64)
                    divided = zip(some["raceId"], some["driverId"], some["laps"], times.tolist(), best_runs_of_cars(times, run_cost), strict=True)
                    for race, driver, laps, own, cuts in divided:
                        if len(cuts) > 1:
                            medians = [float(median(own[a:b])) for a, b in pairwise([*cuts, n])]
                            rows += [(race, driver, laps[cut], *pair) for cut, pair in zip(cuts[1:], pairwise(medians), strict=True)]
            yield pd.DataFrame(rows, columns=["raceId", "driverId", "lap", "before_ms", "after_ms"])

    timed = lap_times.dropna(subset=["raceId", "driverId", "milliseconds"])
    # a lap without a number comes last
    lap = F.struct(F.col("lap").isNull().alias("unnumbered"), "lap", "milliseconds")
    cars = timed.groupBy("raceId", "driverId").agg(F.array_sort(F.collect_set(lap)).alias("own"))
    cars = cars.select("raceId", "driverId", F.col("own.lap").alias("laps"), F.col("own.milliseconds").alias("times"))
    return cars.mapInPandas(changes, "raceId BIGINT, driverId BIGINT, lap INT, before_ms DOUBLE, after_ms DOUBLE")
