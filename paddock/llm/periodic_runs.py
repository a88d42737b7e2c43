"""Stretches of a text whose words repeat with a fixed period, such as looping model output.

The words are put in the order of the suffixes that start at them, with the lengths that
neighbours have in common. Each interval of suffixes sharing a beginning of some length is
searched for squares, two equal stretches of that length in a row that go no further: the
suffix that lies as far ahead must belong to the same interval and part from this one behind
it. Only the smaller children of an interval are tried, so the work stays near linear. A square
is then rotated to the left as far as the words allow, which gives the whole run.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.rows import flat_map

#: A run is at least so many words long, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Characters of a text whose words are Python objects at the same time.
CHARS_AT_ONCE = 1 << 20


class Run(NamedTuple):
    start: int
    length: int
    period: int


def ascii_words(text: str) -> Iterator[list[bytes]]:
    """The words between ASCII white space as UTF-8, a part of the text at a time."""
    rest = b""
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = rest + text[start : start + CHARS_AT_ONCE].encode("utf-8", "surrogatepass")
        words = part.split()
        # the last word may go on in the next part
        rest = words.pop() if words and not part[-1:].isspace() else b""
        yield words
    if rest:
        yield [rest]


def word_numbers(text: str | None) -> tuple[np.ndarray, list[bytes]]:
    """The text as numbers, equal for equal words, and the word behind each number."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    found = array("i")
    for words in ascii_words(text or ""):
        found.extend(map(numbers.__getitem__, words))
    return np.frombuffer(found, np.int32), list(numbers)


def repetitive_stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """First word and end of all stretches that may hold a run.

    Every word of a run occurs in it once per period, so a word that is rarer within its
    stretch belongs to none and divides the stretch.
    """
    open_stretches = [(0, len(words))]
    while open_stretches:
        start, end = open_stretches.pop()
        own = words[start:end].tolist()
        counts = Counter(own)
        if min(counts.values(), default=LEAST_PERIODS) >= LEAST_PERIODS:
            if end - start >= LEAST_WORDS:
                yield start, end
            continue
        first = start
        for place, word in enumerate(own, start):
            if counts[word] < LEAST_PERIODS:
                if place - first >= LEAST_WORDS:
                    open_stretches.append((first, place))
                first = place + 1
        if end - first >= LEAST_WORDS:
            open_stretches.append((first, end))


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes' starts in order, and each start's place in it, by doubling the words compared."""
    n, compared = len(words), 1
    place = np.unique(words, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(place, kind="stable")
    while place[order[-1]] < n - 1:
        key = place * (n + 1)
        key[:-compared] += place[compared:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        place[order[0]] = 0
        place[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        compared *= 2
    return order, place


def common_lengths(words: array, order: array, place: array) -> array:
    """How many words each suffix has in common with the one before it in order."""
    n, common = len(words), 0
    lengths = array("i", bytes(4 * n))
    for start in range(n):
        if not place[start]:
            common = 0
            continue
        other = order[place[start] - 1]
        limit = n - max(start, other)
        while common < limit and words[start + common] == words[other + common]:
            common += 1
        lengths[place[start]] = common
        common -= common > 0
    return lengths


def branching_squares(words: array, order: array, place: array, lengths: array) -> dict[int, list[int]]:
    """For the end of every square that cannot be shifted to the right, the lengths of its halves."""
    n = len(words)
    found = defaultdict(list)

    def search(depth: int, first: int, last: int, largest: tuple[int, int]) -> None:
        for members in (order[first : largest[0]], order[largest[1] + 1 : last + 1]):
            for at in members:
                ahead, behind = at + depth, at - depth
                if ahead < n and first <= place[ahead] <= last:
                    end = ahead + depth
                    if end == n or words[ahead] != words[end]:
                        found[end].append(depth)
                if behind >= 0 and first <= place[behind] <= last and (ahead == n or words[at] != words[ahead]):
                    found[ahead].append(depth)

    # of each open interval: shared length, first suffix, first suffix of the last child, largest child
    depths, firsts, children, largest = [0], [0], [0], [(0, -1)]
    for at in range(1, n + 1):
        common = lengths[at] if at < n else 0
        first = at - 1
        while True:
            if depths[-1] < common:
                depths.append(common)
                firsts.append(first)
                children.append(at)
                largest.append((first, at - 1))
                break
            if at - 1 - children[-1] > largest[-1][1] - largest[-1][0]:
                largest[-1] = (children[-1], at - 1)
            if depths[-1] == common:
                children[-1] = at
                break
            depth, first, skipped = depths.pop(), firsts.pop(), largest.pop()
            children.pop()
            if at - first >= LEAST_PERIODS and LEAST_PERIODS * depth <= n:
                search(depth, first, at - 1, skipped)
    return found


def stretch_runs(numbers: np.ndarray) -> Iterator[Run]:
    order, place = suffix_array(numbers)
    words, order, place = (array("i", part.astype(np.int32).tobytes()) for part in (numbers, order, place))
    for end, halves in branching_squares(words, order, place, common_lengths(words, order, place)).items():
        start = end
        for period in sorted(set(halves)):
            if end - 2 * period >= start:
                continue  # a multiple of the period just found
            start = end - 2 * period
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                yield Run(start, end - start, period)


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs by start, then period: stretches with that smallest period that go on neither way."""
    found = [
        Run(begin + run.start, run.length, run.period)
        for begin, end in repetitive_stretches(words)
        for run in stretch_runs(words[begin:end])
    ]
    return sorted(found, key=itemgetter(0, 2))


def repeated_words(runs: list[Run], n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run after its first period."""
    steps = np.zeros(n + 1, np.int32)
    for run in runs:
        steps[run.start + run.period] += 1
        steps[run.start + run.length] -= 1
    return np.cumsum(steps[:n]) > 0


SUMMARY = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_runs": pa.int64(),
        **dict.fromkeys(("start", "length", "period", "exponent_milli"), pa.int64()),
        "runs_sha256": pa.string(),
        "collapsed_sha256": pa.string(),
    }
)


def summarise(doc_id: int | None, text: str | None) -> tuple:
    numbers, words = word_numbers(text)
    runs = find_runs(numbers)
    listed = hashlib.sha256()
    for run in runs:
        listed.update(b"%d,%d,%d\n" % run)
    collapsed = hashlib.sha256()
    kept = numbers[~repeated_words(runs, len(numbers))]
    for start in range(0, len(kept), CHARS_AT_ONCE):
        collapsed.update(b" " * (start > 0) + b" ".join(map(words.__getitem__, kept[start : start + CHARS_AT_ONCE].tolist())))
    longest = min(runs, key=lambda run: (-run.length, run.start, run.period), default=None)
    shown = (*longest, 1000 * longest.length // longest.period) if longest else (None,) * 4
    return doc_id, len(runs), *shown, listed.hexdigest(), collapsed.hexdigest()


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times length by
    period) of the longest one, null without runs; checksums of the list of all runs and of the
    text without its repetitions. A null text has no words. Repeated rows get a row each.
    """

    def prepare() -> Callable[..., Iterable[tuple]]:
        return lambda doc_id, text: [summarise(doc_id, text)]

    return flat_map(docs.select("doc_id", "text"), prepare, SUMMARY)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, with only the first period of each run.

    Texts without runs stay as they are; in others one space stands between words. Null stays null.
    """

    def collapse(doc_id: int | None, text: str | None) -> list[tuple]:
        numbers, words = word_numbers(text)
        runs = find_runs(numbers)
        if runs:
            kept = numbers[~repeated_words(runs, len(numbers))]
            text = b" ".join(map(words.__getitem__, kept.tolist())).decode("utf-8", "surrogatepass")
        return [(doc_id, text)]

    return flat_map(docs.select("doc_id", "text"), lambda: collapse, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
