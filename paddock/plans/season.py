"""Result, qualifying and standings analytics over silver tables.

Inputs are silver DataFrames (typed, with the missing token as NULL). A car is
classified when its ``position`` is not NULL; ``positionOrder`` is the
complete finishing order. Years come from the race calendar, and rows of races
missing from the calendar are ignored unless stated otherwise.

Aggregations run as two-phase hash aggregates, so a driver present in almost
every race costs a map-side combine rather than a hot reducer. Windows
partition by fine keys (race, or driver and season), never by a driver alone.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalar import lap_time_ms
from paddock.operators.relational import latest_before


def _classified():
    """A car is classified when its position is not NULL."""
    return F.col("position").isNotNull()


def _with_year(df: DataFrame, races: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(races.select("raceId", "year"), "raceId", how)


# --- qualifying -------------------------------------------------------------------

def qualifying_best_time(qualifying: DataFrame) -> DataFrame:
    """Best well-formed M:SS.mmm session time per qualifying row, and how many
    of q1, q2, q3 were well formed."""
    times = [lap_time_ms(q) for q in ("q1", "q2", "q3")]
    sessions = sum(t.isNotNull().cast("int") for t in times)
    return qualifying.select(
        "qualifyId", "raceId", "driverId",
        F.least(*times).alias("best_ms"),
        sessions.alias("sessions"),
    )


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each qualifier's best time behind the race's fastest best time."""
    best = qualifying_best_time(qualifying).where(F.col("best_ms").isNotNull())
    pole = F.min("best_ms").over(Window.partitionBy("raceId"))
    return best.select(
        "qualifyId", "raceId", "driverId", "best_ms", (F.col("best_ms") - pole).alias("gap_ms")
    )


def pole_positions(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Pole positions (qualifying position 1) per driver and season."""
    poles = _with_year(qualifying.where(F.col("position") == 1).select("raceId", "driverId"), races)
    return poles.groupBy("year", "driverId").agg(F.countDistinct("raceId").alias("poles"))


def grid_penalties(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Results whose starting place differs from the qualifying place."""
    q = qualifying.select("qualifyId", "raceId", "driverId", F.col("position").alias("qualifying_position"))
    r = results.select("resultId", "raceId", "driverId", "grid")
    pairs = r.join(q, ["raceId", "driverId"])
    differ = pairs.where(
        F.col("grid").isNotNull() & F.col("qualifying_position").isNotNull()
        & (F.col("grid") != F.col("qualifying_position"))
    )
    return differ.select(
        "resultId", "qualifyId", "raceId", "driverId", "qualifying_position", "grid",
        (F.col("grid") - F.col("qualifying_position")).alias("places"),
    )


# --- race results ----------------------------------------------------------------

def positions_gained(results: DataFrame) -> DataFrame:
    """Places gained between grid and finish for every car that started from the grid."""
    started = results.where(F.col("grid") > 0)
    return started.select(
        "resultId", "raceId", "driverId", "grid", "positionOrder",
        (F.col("grid") - F.col("positionOrder")).alias("positions_gained"),
    )


def dnf_rate_by_constructor(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of each team's entries per season that ended unclassified."""
    rows = _with_year(results.select("raceId", "constructorId", "position"), races)
    agg = rows.groupBy("year", "constructorId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(~_classified(), 1)).alias("dnfs"),
    )
    return agg.withColumn("dnf_rate", F.col("dnfs") / F.col("entries"))


def status_breakdown(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Number of results per season and finishing status label (as stored)."""
    rows = _with_year(results.select("raceId", "statusId"), races)
    labelled = rows.join(status.select("statusId", "status"), "statusId", "left")
    return labelled.groupBy("year", "status").agg(F.count(F.lit(1)).alias("results"))


def constructor_points_from_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season points and race wins per team, computed from race results."""
    rows = _with_year(results.select("raceId", "constructorId", "points", "position", "positionOrder"), races)
    return rows.groupBy("year", "constructorId").agg(
        F.sum("points").alias("points"),
        F.count(F.when(_classified() & (F.col("positionOrder") == 1), 1)).alias("wins"),
    )


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Career totals per driver with a race result."""
    rows = _with_year(results.select("raceId", "driverId", "points", "position", "positionOrder"), races, "left")
    return rows.groupBy("driverId").agg(
        F.countDistinct("raceId").alias("starts"),
        F.count(F.when(_classified() & (F.col("positionOrder") == 1), 1)).alias("wins"),
        F.count(F.when(_classified() & (F.col("positionOrder") <= 3), 1)).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def sprint_vs_race(sprint_results: DataFrame, results: DataFrame) -> DataFrame:
    """Each sprint finish next to the same weekend's race finish of that driver."""
    s = sprint_results.select("raceId", "driverId", F.col("positionOrder").alias("sprint_order"))
    r = results.select("raceId", "driverId", F.col("positionOrder").alias("race_order"))
    return s.join(r, ["raceId", "driverId"]).select(
        "raceId", "driverId", "sprint_order", "race_order",
        (F.col("sprint_order") - F.col("race_order")).alias("change"),
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team, how often each pair of teammates finished ahead.

    A car's place in a race is its smallest positionOrder. The pairs are the
    output itself, so the self-join is confined to one team in one race.
    """
    cars = results.groupBy("raceId", "constructorId", "driverId").agg(
        F.min("positionOrder").alias("place")
    )
    a = cars.select("raceId", "constructorId", F.col("driverId").alias("driver_a"), F.col("place").alias("place_a"))
    b = cars.select("raceId", "constructorId", F.col("driverId").alias("driver_b"), F.col("place").alias("place_b"))
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
    pairs = _with_year(pairs, races)
    return pairs.groupBy("year", "constructorId", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("place_a") < F.col("place_b"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("place_b") < F.col("place_a"), 1)).alias("b_ahead"),
    )


#: Races of a driver on one day are taken in blocks of so many ids or rounds.
RACES_IN_BLOCK = 256


def _joined_runs(runs: DataFrame, by: list[str], order: str) -> DataFrame:
    """The runs of wins of each group, joined end to end in the order of ``order``.

    A stretch of races is described by its races, its wins, the wins it starts and ends
    with, and its longest run of wins, which is all that joining two stretches needs.
    """
    parts = ("races", "wins", "first", "last", "longest")

    def join(a, b):
        return F.struct(
            (a["races"] + b["races"]).alias("races"),
            (a["wins"] + b["wins"]).alias("wins"),
            F.when(a["wins"] == a["races"], a["races"] + b["first"]).otherwise(a["first"]).alias("first"),
            F.when(b["wins"] == b["races"], a["last"] + b["races"]).otherwise(b["last"]).alias("last"),
            F.greatest(a["longest"], b["longest"], a["last"] + b["first"]).alias("longest"),
        )

    nothing = F.struct(*[F.lit(0).cast("bigint").alias(part) for part in parts])
    stretches = F.array_sort(F.collect_list(F.struct(order, *parts)))
    return runs.groupBy(*by).agg(F.aggregate(stretches, nothing, join).alias("run")).select(*by, "run.*")


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each winning driver's longest run of consecutive race wins.

    A driver's races are ordered by date, then raceId. Runs are joined per block of races
    on one day, then per day, then over the days, so no task holds a driver's whole career.
    """
    entries = results.groupBy("driverId", "raceId").agg(
        F.max((_classified() & (F.col("positionOrder") == 1)).cast("bigint")).alias("wins")
    )
    runs = entries.join(races.select("raceId", "date"), "raceId").select(
        "driverId", "date", F.floor(F.col("raceId") / RACES_IN_BLOCK).alias("block"), "raceId",
        F.lit(1).cast("bigint").alias("races"), *[F.col("wins").alias(c) for c in ("wins", "first", "last", "longest")],
    )
    for by, order in ((["driverId", "date", "block"], "raceId"), (["driverId", "date"], "block"), (["driverId"], "date")):
        runs = _joined_runs(runs, by, order)
    return runs.where(F.col("wins") > 0).select("driverId", F.col("longest").alias("longest_streak"))


# --- standings -------------------------------------------------------------------

def championship_points_gap(driver_standings: DataFrame) -> DataFrame:
    """After every race, the points gap between the leader and the next row.

    Two rows tied on the top score give a gap of 0; a race with one row gives
    NULL. Written as two aggregates and a join, so a race with any number of
    rows is handled without gathering its rows.
    """
    rows = driver_standings.where(F.col("points").isNotNull()).select("raceId", "points")
    top = rows.groupBy("raceId").agg(
        F.max("points").alias("leader_points"), F.count(F.lit(1)).alias("n")
    )
    joined = rows.join(top, "raceId")
    second = joined.groupBy("raceId").agg(
        F.count(F.when(F.col("points") == F.col("leader_points"), 1)).alias("at_top"),
        F.max(F.when(F.col("points") < F.col("leader_points"), F.col("points"))).alias("below"),
        F.first("leader_points").alias("leader_points"),
        F.first("n").alias("n"),
    )
    gap = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("at_top") >= 2, F.lit(0.0))
        .otherwise(F.col("leader_points") - F.col("below"))
    )
    return second.select("raceId", "leader_points", gap.alias("gap"))


def races_left(races: DataFrame) -> DataFrame:
    """``year`` and the number of later races that year, for every race.

    Races are ordered by date, round and raceId. They are counted per day first, so no
    window holds more than the days of a year or the races of a day.
    """
    days = races.groupBy("year", "date").agg(F.count(F.lit(1)).alias("held"))
    later_days = Window.partitionBy("year").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = days.select("year", "date", F.coalesce(F.sum("held").over(later_days), F.lit(0)).alias("after"))
    day = Window.partitionBy("year", "date").orderBy(F.col("round").desc(), F.col("raceId").desc())
    same_day = races.select("raceId", "year", "date", (F.row_number().over(day) - 1).alias("later"))
    return same_day.join(after, ["year", "date"]).select(
        "raceId", "year", (F.col("after") + F.col("later")).alias("races_left")
    )


def title_decided(driver_standings: DataFrame, races: DataFrame, results: DataFrame,
                  sprint_results: DataFrame) -> DataFrame:
    """The race at which each season's drivers' title could no longer be lost.

    That is the first race after which the leader is further ahead than a rival could
    make up by scoring, in every race left, the most points anyone took in one race that
    year. Seasons still open, or level at the end, have no row.
    """
    scored = results.select("raceId", "driverId", "points").unionByName(
        sprint_results.select("raceId", "driverId", "points")
    )
    best = _with_year(scored.groupBy("raceId", "driverId").agg(F.sum("points").alias("points")), races).groupBy(
        "year").agg(F.max("points").alias("best"))
    gaps = championship_points_gap(driver_standings).join(races_left(races), "raceId").join(best, "year", "left")
    gaps = gaps.withColumn("lead", F.coalesce("gap", "leader_points"))
    decided = gaps.where(F.col("lead") > F.col("races_left") * F.coalesce("best", F.lit(0.0)))
    first = decided.groupBy("year").agg(
        F.max_by(F.struct("raceId", "leader_points", "lead", "races_left"), "races_left").alias("race")
    ).select("year", "race.*")
    leaders = driver_standings.select("raceId", "driverId", F.col("points").alias("leader_points"))
    return first.join(leaders, ["raceId", "leader_points"]).select(
        "year", "raceId", "driverId", F.col("leader_points").alias("points"), "lead", "races_left"
    )


def standings_reconciliation(driver_standings: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Each stored standings row against points recomputed from race results.

    Within a season, races are ordered by date, then round; a standings row's
    computed points are the driver's race points up to and including its race.
    The running sum is taken in levels so that no window grows with the number of races in
    a season: over the days of the season, over blocks of rounds within a day, and over the
    rounds of a block, where a standings row sorts after the results of its own round.
    """
    block = F.floor(F.col("round") / RACES_IN_BLOCK).alias("block")
    cal = races.select("raceId", "year", "date", block, "round")
    earned = (
        results.groupBy("driverId", "raceId").agg(F.sum("points").alias("earned"))
        .join(cal, "raceId")
    )
    stand = driver_standings.select(
        "driverStandingsId", "raceId", "driverId", F.col("points").alias("stored_points")
    )
    levels = ["driverId", "year", "date", "block"]
    rows = earned.select(*levels, "round", "earned", F.lit(None).cast("bigint").alias("driverStandingsId")).unionByName(
        stand.join(cal, "raceId").select(*levels, "round", F.lit(0.0).alias("earned"), "driverStandingsId")
    )
    is_row = F.col("driverStandingsId").isNotNull()
    upto = Window.partitionBy(*levels).orderBy("round", is_row).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    computed = rows.withColumn("computed_points", F.coalesce(F.sum("earned").over(upto), F.lit(0.0))).where(is_row)
    for depth in (4, 3):
        by, order = levels[: depth - 1], levels[depth - 1]
        earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        before = rows.groupBy(*levels[:depth]).agg(F.sum("earned").alias("total")).select(
            *levels[:depth], F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("before")
        )
        computed = computed.join(before, levels[:depth]).withColumn(
            "computed_points", F.col("computed_points") + F.col("before")).drop("before")
    computed = computed.select("driverStandingsId", "computed_points")
    out = stand.join(computed, "driverStandingsId", "left")
    matches = F.coalesce(F.abs(F.col("stored_points") - F.col("computed_points")) <= F.lit(1e-6), F.lit(False))
    return out.select(
        "driverStandingsId", "raceId", "driverId", "stored_points", "computed_points", matches.alias("matches")
    )


def teammate_components(results: DataFrame) -> DataFrame:
    """Networks of teammates: drivers linked by sharing a team in a race.

    Each (race, team) group links every driver to the group's smallest
    driverId, a star with the same connectivity as all pairs but only one edge
    per result row.
    """
    from paddock.operators.graph import connected_components

    group_min = F.min("driverId").over(Window.partitionBy("raceId", "constructorId"))
    edges = results.select(F.col("driverId").alias("src"), group_min.alias("dst")).distinct()
    linked = connected_components(edges).withColumnRenamed("id", "driverId")
    drivers = results.select("driverId").distinct()
    return drivers.join(linked, "driverId", "left").select(
        "driverId", F.coalesce("component", "driverId").alias("component_id")
    )


def points_by_grid_position(results: DataFrame, races: DataFrame) -> DataFrame:
    """What each starting slot is worth, per season: starts, average points,
    wins and podiums of the cars that started there (0 is a pit-lane start;
    cars with no grid place are left out)."""
    rows = _with_year(results.where(F.col("grid").isNotNull()).select(
        "raceId", "grid", "points", "position", "positionOrder"), races)
    return rows.groupBy("year", "grid").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg("points").alias("avg_points"),
        F.count(F.when(_classified() & (F.col("positionOrder") == 1), 1)).alias("wins"),
        F.count(F.when(_classified() & (F.col("positionOrder") <= 3), 1)).alias("podiums"),
    )


def overtaking_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """How much the order changes at each circuit: races held, cars that
    started from the grid, their average places gained, and the share of them
    that finished ahead of their starting place."""
    started = results.where(F.col("grid") > 0).select(
        "raceId", (F.col("grid") - F.col("positionOrder")).alias("gained")
    )
    placed = started.join(races.select("raceId", "circuitId"), "raceId")
    return placed.groupBy("circuitId").agg(
        F.countDistinct("raceId").alias("races"),
        F.count(F.lit(1)).alias("starts"),
        F.avg("gained").alias("avg_positions_gained"),
        (F.count(F.when(F.col("gained") > 0, 1)) / F.count(F.lit(1))).alias("gain_share"),
    )


def standings_before_race(results: DataFrame, races: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """The championship place and points that each driver brought into a race.

    They come from the driver's last standings row of an earlier race of the same year, by date, round and
    raceId. Without one the driver has 0 points and no place.
    """
    calendar = races.select("raceId", "year", F.struct("date", "round", "raceId").alias("race"))
    entries = results.select("resultId", "raceId", "driverId").join(calendar, "raceId")
    standings = driver_standings.where(F.col("driverId").isNotNull()).join(calendar, "raceId")
    found = latest_before(entries, standings, ["year", "driverId"], "race", "driverStandingsId", ["points", "position"])
    return found.select(
        "resultId", "raceId", "driverId",
        F.when(F.col("state").isNull(), 0.0).otherwise(F.col("state.points")).alias("points_before"),
        F.col("state.position").alias("place_before"),
    )


def driver_links(results: DataFrame, start: int) -> DataFrame:
    """The shortest chain of teammates from the driver ``start`` to every driver with results.

    ``links`` is the chain's length and ``via`` the driver before this one, the smallest id where
    several would do. Drivers whom no chain reaches have neither.
    """
    from paddock.operators.graph import shortest_chains

    drivers = results.select("driverId").distinct()
    team = F.struct("raceId", "constructorId")
    chains = shortest_chains(results.select(F.col("driverId").alias("member"), team.alias("team")), "team", start)
    return drivers.join(chains.withColumnRenamed("member", "driverId"), "driverId", "left")


def retirement_patterns(results: DataFrame, races: DataFrame, least: int = 3, least_share: float = 0.01) -> DataFrame:
    """Teams, circuits, starting zones and statuses that occur together in retirements.

    A combination of two or more of them is listed if at least ``least`` retirements, and at least
    ``least_share`` of all, have it. ``lift`` compares its number with what chance would give. A zone is
    five starting places (0: pit lane). One grouping counts all combinations at once.
    """
    traits = ["constructorId", "circuitId", "grid_zone", "statusId"]
    retired = results.where(~_classified()).join(races.select("raceId", "circuitId"), "raceId")
    retired = retired.withColumn("grid_zone", F.ceil(F.col("grid") / 5).cast("int"))
    combined = [F.grouping(t) == 0 for t in traits]
    counts = retired.cube(*traits).agg(
        F.count(F.lit(1)).alias("retirements"),
        # traits that are missing belong to no combination
        F.array(*[F.when(own, F.lit(t)) for own, t in zip(combined, traits, strict=True)]).alias("traits"),
    )
    total = retired.agg(F.count(F.lit(1))).scalar()
    named = reduce(and_, [F.array_contains(F.array_compact("traits"), t) == F.col(t).isNotNull() for t in traits])
    common = counts.where(named & (F.col("retirements") >= least) & (F.col("retirements") >= least_share * total))
    common = common.withColumn("size", F.size(F.array_compact("traits"))).drop("traits")
    found = common.where("size > 1").withColumn("expected", total.cast("double"))
    for trait in traits:
        # what belongs to a frequent combination is frequent itself
        single = common.where(F.col(trait).isNotNull() & (F.col("size") == 1)).select(trait, F.col("retirements").alias("own"))
        found = found.join(single, trait, "left").withColumn("expected", F.col("expected") * F.coalesce(F.col("own") / total, F.lit(1.0))).drop("own")
    return found.select(*traits, "retirements", (F.col("retirements") / F.col("expected")).alias("lift"))
