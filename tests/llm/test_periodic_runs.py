"""Periodic runs against a search by definition, on made-up words."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from paddock.llm import periodic_runs

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def by_definition(words: list) -> list[tuple[int, int, int]]:
    """Every stretch whose words repeat at a distance and that goes on neither way, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 50))]
    for _ in range(rng.randint(0, 3)):
        place, loop = rng.randint(0, len(words)), [rng.randrange(3) for _ in range(rng.randint(1, 7))]
        words[place:place] = (loop * 9)[: rng.randint(1, 8 * len(loop))]
    return words


def test_runs_match_their_definition():
    rng = random.Random(5)
    for _ in range(3000):
        words = made_up_words(rng)
        assert [tuple(run) for run in periodic_runs.find_runs(np.array(words, np.int32))] == by_definition(words)


def test_long_loops_are_found_whole():
    """A very long text that repeats one word, and one that repeats a long stretch."""
    for period in (1, 3_000):
        words = np.arange(30_000, dtype=np.int32) % period
        assert periodic_runs.find_runs(words) == [(0, 30_000, period)]


def test_summaries_and_collapsed_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "one", "la " * 5, "la " * 6, "x" * 3_000_000, "a b " * 9, "é ü\té ü\né ü\x0bé ü  é"]
    texts += [" ".join(map(str, made_up_words(rng))) for _ in range(150)]
    texts += texts[-3:]
    rows = [(n // 2 or None, text, "own", 1) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, period STRING, n_runs INT").repartition(3)
    want = []
    for doc_id, text, _, _ in rows:
        words = [word for word in SPACE.split(text or "") if word]
        runs = by_definition(words)
        dropped = {n for start, length, period in runs for n in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        listed = "".join("%d,%d,%d\n" % run for run in runs)
        kept = " ".join(word for n, word in enumerate(words) if n not in dropped)
        sums = [hashlib.sha256(part.encode()).hexdigest() for part in (listed, kept)]
        want.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], *sums))
    order = repr
    assert sorted(map(tuple, periodic_runs.summarise_runs(docs).collect()), key=order) == sorted(want, key=order)
    collapsed = [(row.doc_id, row.text) for row in periodic_runs.collapse_runs(docs).collect()]
    assert (2, "la la la la la") not in collapsed and (2, "la") in collapsed and (None, None) in collapsed
    assert periodic_runs.summarise_runs(docs.limit(0)).count() == 0
