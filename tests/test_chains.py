"""Shortest chains through groups, against a plain search. All groups are made up for these tests."""

from __future__ import annotations

import random

import pytest

from paddock.operators import graph


def plain_chains(rows, start) -> dict:
    found, newest = {start: (0, None)}, {start}
    while newest:
        links = found[next(iter(newest))][0] + 1
        near = {}
        for member in newest:
            for group in {g for m, g in rows if m == member}:
                for other in {m for m, g in rows if g == group} - set(found):
                    near[other] = min(member, near.get(other, member))
        found |= {member: (links, via) for member, via in near.items()}
        newest = set(near)
    return found


@pytest.mark.parametrize("seed", range(2))
def test_chains_match_a_plain_search(spark, seed):
    rng = random.Random(seed)
    rows = [(n + rng.randint(0, 2), g) for g, n in enumerate(range(12))] + [(n + rng.randint(0, 2), g) for g, n in enumerate(range(12))]
    rows += [(member, group + 100) for member, group in rows]
    df = spark.createDataFrame([*rows, (None, 1), (3, None), (40, None)], "member BIGINT, team INT")
    start = rows[0][0]
    got = {row.member: (row.links, row.via) for row in graph.shortest_chains(df, "team", start, levels_per_checkpoint=2).collect()}
    assert got == plain_chains(rows, start)


def test_groups_with_the_same_members_are_followed_once(spark):
    rows = [(member, team) for team in range(50) for member in (1, 2)] + [(2, 50), (3, 50), (4, 51)]
    df = spark.createDataFrame(rows, "member BIGINT, team INT")
    kept = sorted(tuple(row) for row in graph._distinct_groups(df, "team").select("member", "team").collect())
    assert kept == [(1, 0), (2, 0), (2, 50), (3, 50)]
