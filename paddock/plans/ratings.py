"""Driver strength from finishing orders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir

#: Share of the rivals' mean strength that a race adds to a driver's own.
RIVALS_SHARE = 0.5
#: Steps between two checkpoints, which keep the plan short.
STEPS_PER_CHECKPOINT = 4


def driver_strength_by_season(results: DataFrame, races: DataFrame, accuracy: float = 1e-5) -> DataFrame:
    """Strength of every driver per season: whom they beat, with credit for strong rivals.

    A race gives a driver the share of its rivals placed behind it, equal places
    counting half, plus half the mean strength of those rivals; a driver's strength is
    the mean over its races of the year. Starting from 1, all strengths are computed
    anew until they settle: each step at least halves what is left of the error. A step
    is two grouped sums, by race and by driver, so no task sees more than its groups.

    A driver's place is its smallest ``positionOrder``. Races of fewer than two drivers
    and races missing from ``races`` do not count.
    """
    ensure_checkpoint_dir(results.sparkSession)
    places = (
        results.groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("place"))
        .join(races.select("raceId", "year"), "raceId")
        .where(F.col("driverId").isNotNull() & F.col("place").isNotNull())
    )
    # the field of one race: how many drivers finished in each place, and how many in all
    field = places.groupBy("raceId", "place").agg(F.count("*").alias("level"))
    behind = field.alias("a").join(field.alias("b"), "raceId").groupBy("raceId", F.col("a.place").alias("place")).agg(
        F.sum("b.level").alias("drivers"),
        F.sum(F.when(F.col("b.place") > F.col("a.place"), F.col("b.level"))
              .when(F.col("b.place") == F.col("a.place"), (F.col("b.level") - 1) / 2).otherwise(0)).alias("beaten"),
    )
    starts = places.join(behind, ["raceId", "place"]).where("drivers > 1").select(
        "year", "raceId", "driverId", (F.col("drivers") - 1).alias("rivals"),
        (F.col("beaten") / (F.col("drivers") - 1)).alias("share"),
    ).checkpoint()

    strength = starts.groupBy("year", "driverId").agg(F.lit(1.0).alias("strength"), F.count("*").alias("races"))
    for step in range(1, math.ceil(math.log(accuracy, RIVALS_SHARE)) + 2):
        rated = starts.join(strength.select("year", "driverId", "strength"), ["year", "driverId"])
        totals = rated.groupBy("raceId").agg(F.sum("strength").alias("total"))
        rivals = (F.col("total") - F.col("strength")) / F.col("rivals")
        strength = rated.join(totals, "raceId").groupBy("year", "driverId").agg(
            F.avg(F.col("share") + RIVALS_SHARE * rivals).alias("strength"), F.count("*").alias("races")
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            strength = strength.checkpoint()
    return strength.select("year", "driverId", "strength", "races")
