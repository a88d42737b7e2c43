"""Property tests: the column functions agree with plain-Python readings of
the same rules on generated text, and reloading changes nothing."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.functions import lap_time_ms, to_int
from paddock.plans import gold as gold_plan
from paddock.plans import silver as silver_plan
from paddock.sources import bronze

LAP = re.compile(r"^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$")
INT32 = (-(2**31), 2**31 - 1)

numberish = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.sampled_from(["\\N", "", " ", "pit", "R", "3.7", "-3.7", "+5", "1e3", " 12 "]),
)
lapish = st.one_of(
    st.builds(lambda m, s, t: f"{m}:{s:02d}.{t:03d}", st.integers(0, 200), st.integers(0, 99), st.integers(0, 999)),
    st.sampled_from(["\\N", "", "1:23.45", "83.456", " 1:23.456 ", "1:2.345", "\t1:23.456"]),
)


def expected_int(text: str):
    if text == "\\N":
        return None
    t = text.strip()
    try:
        value = int(t)
    except ValueError:
        try:
            f = float(t)
        except ValueError:
            return None
        if math.isnan(f) or math.isinf(f):
            return None
        value = int(f)
    return value if INT32[0] <= value <= INT32[1] else None


def expected_lap(text: str):
    m = LAP.match(text)
    if not m:
        return None
    total = int(m.group(1)) * 60000 + int(m.group(2)) * 1000 + int(m.group(3))
    return total if total <= INT32[1] else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(numberish, min_size=1, max_size=200))
def test_to_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_int("v")).collect()]
    assert got == [expected_int(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lapish, min_size=1, max_size=200))
def test_lap_time_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lap_time_ms("v")).collect()]
    assert got == [expected_lap(v) for v in values]


def test_reloading_changes_nothing(spark, sf_small, namespace):
    frames = bronze.read_sources(spark, sf_small)
    silver_ns, gold_ns = f"{namespace}_s", f"{namespace}_g"
    first = {}
    for run in range(2):
        silver_plan.store_silver(spark, frames, silver_ns).collect()
        stored = {t: spark.table(f"{silver_ns}.{t}") for t in frames}
        silver = dict(stored)
        for t in gold_plan.GOLD_TABLES:
            if t in gold_plan.buildable(silver):
                gold_plan.store_gold_table(spark, silver, t, gold_ns)
        snapshot = {f"s.{t}": spark.table(f"{silver_ns}.{t}") for t in frames}
        snapshot.update({f"g.{t}": spark.table(f"{gold_ns}.{t}") for t in gold_plan.GOLD_TABLES
                         if spark.catalog.tableExists(f"{gold_ns}.{t}")})
        if run == 0:
            first = {k: sorted(tuple(r) for r in v.collect()) for k, v in snapshot.items()}
        else:
            for k, v in snapshot.items():
                assert sorted(tuple(r) for r in v.collect()) == first[k], k


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=300))
def test_exact_median_matches_python(spark, rows):
    import statistics

    from paddock.operators.stats import exact_median

    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: (r.median, r.n) for r in exact_median(df, ["g"], "v", count_alias="n").collect()}
    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: (float(statistics.median(vs)), len(vs)) for g, vs in groups.items()}


snapshot_rows = st.dictionaries(
    st.integers(1, 40),
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from([0.0, 1.5, 25.0]))),
    max_size=30,
)


race_days = st.lists(st.integers(0, 6), min_size=1, max_size=25)
finishes = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 24), st.integers(1, 3), st.booleans()), max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(race_days, finishes)
def test_win_streaks_match_python(spark, days, rows):
    import datetime as dt

    from paddock.plans.season import win_streaks

    # Made-up calendar: race i runs on day days[i]; several races can share a day.
    races = [(i, dt.date(2025, 1, 1) + dt.timedelta(days=d)) for i, d in enumerate(days)]
    results = [(n, driver, race % len(days), order, 1 if classified else None)
               for n, (driver, race, order, classified) in enumerate(rows)]
    races_df = spark.createDataFrame(races, "raceId bigint, date date")
    results_df = spark.createDataFrame(
        results, "resultId bigint, driverId bigint, raceId bigint, positionOrder int, position int"
    )
    got = {r.driverId: r.longest_streak for r in win_streaks(results_df, races_df).collect()}

    date_of = dict(races)
    entries: dict = {}
    for _, driver, race, order, position in results:
        won = order == 1 and position is not None
        entries.setdefault(driver, {})
        entries[driver][race] = entries[driver].get(race, False) or won
    want = {}
    for driver, per_race in entries.items():
        best = run = 0
        for race in sorted(per_race, key=lambda r: (date_of[r], r)):
            run = run + 1 if per_race[race] else 0
            best = max(best, run)
        if best > 0:
            want[driver] = best
    assert got == want


calendar = st.lists(st.tuples(st.integers(2024, 2025), st.integers(0, 5), st.integers(1, 4)), min_size=1, max_size=15)
scores = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 14), st.sampled_from([0.0, 1.0, 12.5, 25.0])), max_size=40)
snapshots = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 16), st.sampled_from([0.0, 25.0, 37.5])), max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(calendar, scores, snapshots)
def test_standings_reconciliation_matches_python(spark, cal, pts, stands):
    import datetime as dt

    from paddock.plans.season import standings_reconciliation

    # Made-up seasons: race i is in year y on day d with round r (days and rounds may repeat).
    races = [(i, y, dt.date(y, 3, 1) + dt.timedelta(days=d), r) for i, (y, d, r) in enumerate(cal)]
    results = [(n, driver, race % len(cal), p) for n, (driver, race, p) in enumerate(pts)]
    standings = [(n, race, driver, p) for n, (driver, race, p) in enumerate(stands)]  # races >= len(cal) are unknown
    got = {
        r.driverStandingsId: (r.computed_points, r.matches)
        for r in standings_reconciliation(
            spark.createDataFrame(standings, "driverStandingsId bigint, raceId bigint, driverId bigint, points double"),
            spark.createDataFrame(results, "resultId bigint, driverId bigint, raceId bigint, points double"),
            spark.createDataFrame(races, "raceId bigint, year int, date date, round int"),
        ).collect()
    }
    info = {i: (y, d, r) for i, y, d, r in races}
    want = {}
    for sid, race, driver, stored in standings:
        if race not in info:
            want[sid] = (None, False)
            continue
        y, d, r = info[race]
        total = sum(p for _, drv, rc, p in results if drv == driver and info[rc][0] == y and (info[rc][1], info[rc][2]) <= (d, r))
        want[sid] = (float(total), abs(stored - total) <= 1e-6)
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(1, 3), st.integers(0, 12)), min_size=1, max_size=10),
       st.lists(st.tuples(st.integers(1, 2), st.integers(1, 3), st.integers(1, 4), st.integers(0, 14)), max_size=20))
def test_tyre_stints_match_python(spark, cars, stops):
    from paddock.plans.pits import tyre_stints

    # Made-up cars (race, driver, laps completed) and stops (race, driver, stop, lap).
    results = spark.createDataFrame([(n, *c) for n, c in enumerate(cars)], "resultId bigint, raceId bigint, driverId bigint, laps int")
    pit_stops = spark.createDataFrame(stops or [(0, 0, 0, 0)], "raceId bigint, driverId bigint, stop int, lap int")
    got = sorted(tuple(r) for r in tyre_stints(results, pit_stops).collect())
    laps: dict = {}
    for race, driver, n in cars:
        if n > 0:
            laps[(race, driver)] = max(laps.get((race, driver), 0), n)
    want = []
    for (race, driver), n in laps.items():
        ends = sorted({lap for r, d, _, lap in stops if (r, d) == (race, driver) and lap < n}) + [n]
        start = 1
        for i, end in enumerate(ends, start=1):
            want.append((race, driver, i, start, end, end - start + 1))
            start = end + 1
    assert got == sorted(want)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(1, 4), st.integers(1, 6), st.one_of(st.none(), st.integers(1, 3))),
                min_size=1, max_size=60))
def test_lead_changes_match_python(spark, rows):
    from paddock.plans.laps import lead_changes_per_race

    # Made-up laps (race, driver, lap, position); repeated keys are made exact copies.
    first = {}
    for race, driver, lap, pos in rows:
        first.setdefault((race, driver, lap), pos)
    laps = [(*k, first[k], "1:30.000", 90000) for k in [(r, d, lp) for r, d, lp, _ in rows]]
    df = spark.createDataFrame(laps, "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int")
    got = {r.raceId: r.lead_changes for r in lead_changes_per_race(df).collect()}
    want = {}
    for race in {k[0] for k in first}:
        leaders: dict = {}
        for (r, d, lap), pos in first.items():
            if r == race and pos == 1:
                leaders.setdefault(lap, set()).add(d)
        want[race] = sum(1 for lap in leaders if lap > 1 and lap - 1 in leaders and leaders[lap] != leaders[lap - 1])
    assert got == want


lap_rows = st.lists(
    st.tuples(st.integers(1, 2), st.integers(1, 3), st.integers(1, 6), st.one_of(st.none(), st.integers(1, 4)),
              st.one_of(st.none(), st.integers(80000, 95000))),
    min_size=1, max_size=50,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(lap_rows)
def test_lap_windows_match_python(spark, rows):
    from paddock.plans.laps import gap_to_leader, lap_position_changes

    # Made-up laps (race, driver, lap, position, milliseconds); repeated keys become exact copies.
    first = {}
    for race, driver, lap, pos, ms in rows:
        first.setdefault((race, driver, lap), (pos, ms))
    laps = [(*k, *first[k], "x") for k in [(r, d, lp) for r, d, lp, _, _ in rows]]
    df = spark.createDataFrame(
        laps, "raceId bigint, driverId bigint, lap int, position int, milliseconds int, time string"
    )

    cumulative = {}
    for (race, driver, lap) in first:
        cumulative[(race, driver, lap)] = sum(
            ms or 0 for (r, d, lp), (_, ms) in first.items() if (r, d) == (race, driver) and lp <= lap
        )
    has_time = {k: any(ms is not None for (r, d, lp), (_, ms) in first.items()
                       if (r, d) == k[:2] and lp <= k[2]) for k in first}
    want_gap = {}
    for k, total in cumulative.items():
        value = total if has_time[k] else None
        same_lap = [cumulative[j] for j in first if j[0] == k[0] and j[2] == k[2] and has_time[j]]
        want_gap[k] = (value, None if value is None else value - min(same_lap))
    got_gap = {(r.raceId, r.driverId, r.lap): (r.cumulative_ms, r.gap_ms) for r in gap_to_leader(df).collect()}
    assert got_gap == want_gap

    want_moves = {}
    for (race, driver, lap), (pos, _) in first.items():
        gained, lost = want_moves.get((race, driver), (0, 0))
        before = first.get((race, driver, lap - 1), (None, None))[0]
        if pos is not None and before is not None:
            gained += max(0, before - pos)
            lost += max(0, pos - before)
        want_moves[(race, driver)] = (gained, lost)
    got_moves = {(r.raceId, r.driverId): (r.places_gained, r.places_lost) for r in lap_position_changes(df).collect()}
    assert got_moves == want_moves


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.sampled_from([0.0, 10.0, 18.0, 25.0]))),
                min_size=1, max_size=30))
def test_points_gap_matches_python(spark, rows):
    from paddock.plans.season import championship_points_gap

    # Made-up standings rows (race, points); duplicates count.
    df = spark.createDataFrame([(n, r, n, p) for n, (r, p) in enumerate(rows)],
                               "driverStandingsId bigint, raceId bigint, driverId bigint, points double")
    got = {r.raceId: (r.leader_points, r.gap) for r in championship_points_gap(df).collect()}
    want = {}
    for race in {r for r, p in rows if p is not None}:
        pts = sorted((p for r, p in rows if r == race and p is not None), reverse=True)
        want[race] = (pts[0], None if len(pts) < 2 else pts[0] - pts[1])
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2), st.integers(1, 4), st.integers(1, 6)), max_size=40))
def test_teammate_duels_match_python(spark, rows):
    import datetime as dt

    from paddock.plans.season import teammate_head_to_head

    # Made-up results (race, team, driver, finishing order); races 1-3 are in the calendar.
    races = spark.createDataFrame([(1, 2024, dt.date(2024, 3, 1)), (2, 2024, dt.date(2024, 4, 1)),
                                   (3, 2025, dt.date(2025, 3, 1))], "raceId bigint, year int, date date")
    results = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)] or [(0, 9, 9, 9, 9)],
                                    "resultId bigint, raceId bigint, constructorId bigint, driverId bigint, positionOrder int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in teammate_head_to_head(results, races).collect()}
    year = {1: 2024, 2: 2024, 3: 2025}
    place: dict = {}
    for race, team, driver, order in rows:
        key = (race, team, driver)
        place[key] = min(place.get(key, order), order)
    want: dict = {}
    for (race, team, a), pa in place.items():
        for (race2, team2, b), pb in place.items():
            if (race2, team2) == (race, team) and a < b and race in year:
                k = (year[race], team, a, b)
                n, wa, wb = want.get(k, (0, 0, 0))
                want[k] = (n + 1, wa + (pa < pb), wb + (pb < pa))
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(2024, 2026)), st.one_of(st.none(), st.integers(1, 5))),
                max_size=40))
def test_latest_snapshot_per_group_matches_python(spark, rows):
    from paddock.operators.relational import latest_snapshot_per_group

    # Made-up (season, round) rows; NULL seasons or rounds never match.
    df = spark.createDataFrame([(n, y, r) for n, (y, r) in enumerate(rows)] or [(0, None, None)],
                               "id bigint, year int, round int")
    got = sorted(r.id for r in latest_snapshot_per_group(df, "round", ["year"]).collect())
    top: dict = {}
    for y, r in rows:
        if y is not None and r is not None:
            top[y] = max(top.get(y, r), r)
    want = sorted(n for n, (y, r) in enumerate(rows) if y is not None and r is not None and r == top[y])
    assert got == want
