"""Finding benchmark items in documents, exact or with some words changed.

The texts are compared as sequences of words. A document window as long as an item is
worth a look only where it shares an unbroken run of words with the item: an item
of ``m`` words with at most ``k`` edits keeps one run of ``(m - k) / (k + 1)`` words or
more. Such windows and the items are embedded by random walks (CGK): a walk reads the
sequence word by word and a random bit, fixed for each step and word, says whether it
moves on. After an edit two walks soon fall into step again, so few edits leave few
positions different. Each repetition compares a few sampled positions of its own walk;
their number follows from the recall wanted. Windows that agree in one repetition are
verified by their exact edit distance. Items too short for an edit are found where their
only run, the whole item, occurs.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paddock.llm.licenses import WORD_BYTES
from paddock.llm.rows import record_batch, slices

#: Benchmark text that one pass over the documents carries to every task.
CHARS_PER_PASS = 16_000_000
#: One edit for every so many words: a similarity of 0.8 or more. Shorter items allow none.
WORDS_PER_EDIT = 5
#: An unbroken run longer than this is not asked for.
LONGEST_RUN = 4
#: Steps of a walk for each word of an item, positions compared in a repetition.
STEPS_PER_WORD, SAMPLED = 2, 2
#: Random bits are fixed for each step and one of so many groups of words.
WORD_GROUPS = 1024
#: Windows embedded at a time.
WINDOWS_AT_ONCE = 20_000

#: Scripts written without spaces between words, by the names of their characters.
UNSPACED = (
    "CJK ", "IDEOGRAPHIC ", "HIRAGANA ", "KATAKANA", "HALFWIDTH KATAKANA", "BOPOMOFO ", "YI ", "THAI ", "LAO ", "KHMER ",
    "MYANMAR ", "TIBETAN ", "TAI ", "NEW TAI ", "JAVANESE ", "BALINESE ",
)


class Spacing(dict[int, int | str]):
    """What stands for a character outside ASCII when words are split; filled as characters come up."""

    def __missing__(self, code: int) -> int | str:
        char = chr(code)
        kind = unicodedata.category(char)[0]
        if kind in "PSZ":
            self[code] = " "
        elif kind in "LMN" and unicodedata.name(char, "").startswith(UNSPACED):
            self[code] = f" {char} "
        else:
            self[code] = code
        return self[code]


SPACING, NOT_ASCII = Spacing(), re.compile(r"[^\x00-\x7F]+")

LEAKS = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "last_word": pa.int64(),
        "edits": pa.int64(),
        "item_words": pa.int64(),
    }
)


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case without punctuation; in scripts without spaces, each character."""
    text = (text or "").lower()
    if not text.isascii():
        text = NOT_ASCII.sub(lambda run: run[0].translate(SPACING), text)
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def fewest_edits(item: dict[int, int], length: int, region: Iterable[int]) -> tuple[int, int]:
    """Smallest edit distance of an item to any stretch of ``region``, and where that stretch ends.

    ``item`` maps a word to the bits of its positions. One pass over the region with
    bit-parallel columns of the edit table.
    """
    everything, last = (1 << length) - 1, 1 << length - 1
    up, down, distance = everything, 0, length
    best = (length, -1)
    for at, word in enumerate(region):
        same = item.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & everything, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & everything, right_down << 1 & everything
        vertical = same | down
        up, down = right_down | ~(vertical | right_up) & everything, right_up & vertical
        best = min(best, (distance, at))
    return best


@dataclass
class ItemIndex:
    """Benchmark items as word numbers, with their runs and embeddings."""

    item_ids: list[int | None]
    items: list[np.ndarray]
    vocabulary: dict[bytes, int]
    recall: float
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def build(cls, rows: Iterable[tuple[int | None, str | None]], recall: float) -> ItemIndex:
        vocabulary: dict[bytes, int] = {}
        kept = [(item_id, words) for item_id, text in rows if (words := words_of(text))]
        items = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]) for _, words in kept]
        index = cls([item_id for item_id, _ in kept], items, vocabulary, recall)
        found: dict[int, list[tuple[int, int, int]]] = {}
        for number, item in enumerate(items):
            edits = len(item) // WORDS_PER_EDIT
            size = min(LONGEST_RUN, math.ceil((len(item) - edits) / (edits + 1)))
            found.setdefault(size, []).extend(
                (int(code), number, at) for at, code in enumerate(run_codes(item, size))
            )
        for size, entries in found.items():
            table = np.array(sorted(entries), np.int64)
            index.runs[size] = table[:, 0], table[:, 1], table[:, 2]
        if items:
            index.embed_items()
        return index

    def embed_items(self) -> None:
        """Choose walks, sampled positions and the number of repetitions, and embed the items."""
        random = np.random.default_rng(0)
        self.lengths = np.array([len(item) for item in self.items])
        steps = STEPS_PER_WORD * int(self.lengths.max())
        # exact copies always agree, so items without edits say nothing about the repetitions needed
        editable = [item for item in self.items if len(item) >= WORDS_PER_EDIT] or self.items
        trials = [editable[n] for n in random.integers(0, len(editable), 200)]
        edited = [with_edits(item, len(item) // WORDS_PER_EDIT, random) for item in trials]
        self.bits = random.integers(0, 2, (8, steps, WORD_GROUPS), np.int8)
        self.samples = random.random((8, SAMPLED))
        lengths = np.array([len(item) for item in trials])
        agree = (self.signatures(padded(trials), lengths) == self.signatures(padded(edited), lengths)).all(axis=2)
        repetitions = math.ceil(math.log(1 - self.recall) / math.log(1 - min(0.999, max(0.02, agree.mean()))))
        self.bits = random.integers(0, 2, (repetitions, steps, WORD_GROUPS), np.int8)
        self.samples = random.random((repetitions, SAMPLED))
        self.embedded = self.signatures(padded(self.items), self.lengths)

    def signatures(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Words at the sampled positions of each repetition's walk: repetition x window x position."""
        repetitions, steps = self.bits.shape[:2]
        wanted = (self.samples[:, None, :] * lengths[None, :, None] * STEPS_PER_WORD).astype(np.int64)
        out = np.zeros((repetitions, len(windows), SAMPLED), np.int64)
        rows, at = np.arange(len(windows)), np.zeros((repetitions, len(windows)), np.int64)
        groups = np.arange(repetitions)[:, None]
        for step in range(min(steps, STEPS_PER_WORD * int(lengths.max()))):
            word = windows[rows, np.minimum(at, windows.shape[1] - 1)]
            for k in range(SAMPLED):
                out[:, :, k] = np.where(wanted[:, :, k] == step, word, out[:, :, k])
            at += self.bits[groups, step, word % WORD_GROUPS]
        return out

    def numbers(self, text: str | None) -> np.ndarray:
        """The text's words as numbers of the items' words; 0 for any other word."""
        words, number = words_of(text), self.vocabulary.get
        return np.fromiter((number(word, 0) for word in words), np.int64, len(words))

    def windows(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Item and first word of every window that shares a run with the item."""
        out: set[tuple[int, int]] = set()
        for size, (codes, items, places) in self.runs.items():
            if len(words) < size:
                continue
            known = np.flatnonzero(np.logical_and.reduce([words[k : len(words) - size + 1 + k] > 0 for k in range(size)]))
            if not len(known):
                continue
            seen = run_codes(words, size)[known]
            low, high = np.searchsorted(codes, seen, "left"), np.searchsorted(codes, seen, "right")
            for k in np.flatnonzero(high > low):
                for entry in range(low[k], high[k]):
                    out.add((int(items[entry]), int(known[k] - places[entry])))
        return out


def run_codes(words: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` words."""
    code = np.zeros(max(0, len(words) - size + 1), np.int64)
    for k in range(size):
        code = code * np.int64(1_000_003) + words[k : k + len(code)]
    return code


def padded(rows: list[np.ndarray]) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows)) + 1), -1, np.int64)
    for row, words in zip(out, rows, strict=True):
        row[: len(words)] = words
    return out


def with_edits(item: np.ndarray, edits: int, random: np.random.Generator) -> np.ndarray:
    """A copy with ``edits`` words replaced, removed or added at random places."""
    words = item.tolist()
    for kind in random.integers(0, 3, edits):
        at = int(random.integers(0, len(words)))
        words[at : at + (kind != 2)] = [] if kind == 1 else [0]
    return np.array(words or [0])


def _leaks(documents: list[tuple[int | None, np.ndarray]], index: ItemIndex) -> list[tuple]:
    """Verified leaks of a few documents, the closest stretch for each document and item."""
    looked: list[tuple[int, int, int]] = []
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for doc, (_, words) in enumerate(documents):
        for number, at in index.windows(words):
            length = len(index.items[number])
            if length >= WORDS_PER_EDIT:
                looked.append((doc, number, at))
            elif np.array_equal(words[at : at + length], index.items[number]):
                best[doc, number] = min(best.get((doc, number), (0, at + length - 1)), (0, at + length - 1))
    for first in range(0, len(looked), WINDOWS_AT_ONCE):
        part = looked[first : first + WINDOWS_AT_ONCE]
        items = np.array([item for _, item, _ in part])
        texts = [documents[doc][1][max(0, at) : max(0, at + index.lengths[item])] for doc, item, at in part]
        alike = (index.signatures(padded(texts), index.lengths[items]) == index.embedded[:, items]).all(axis=2).any(axis=0)
        for k in np.flatnonzero(alike):
            doc, number, at = part[k]
            item, words = index.items[number], documents[doc][1]
            allowed = len(item) // WORDS_PER_EDIT
            start = max(0, at - allowed)
            places: dict[int, int] = {}
            for place, word in enumerate(item.tolist()):
                places[word] = places.get(word, 0) | 1 << place
            edits, end = fewest_edits(places, len(item), words[start : at + len(item) + allowed].tolist())
            if edits <= allowed:
                best[doc, number] = min(best.get((doc, number), (edits, start + end)), (edits, start + end))
    return [
        (documents[doc][0], index.item_ids[number], end, edits, len(index.items[number]))
        for (doc, number), (edits, end) in sorted(best.items())
    ]


def find_leaks(docs: DataFrame, benchmark: DataFrame, recall: float = 0.99) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Words are compared in lower case without punctuation and symbols; in
    scripts without spaces, such as Chinese or Thai, each character is a word. An item
    counts as contained when at most one edit for every five of its words turns it into a
    stretch of the document; ``last_word`` is where the closest stretch ends. ``recall`` is
    the share of such stretches, with as many edits as allowed, that the search is built to
    find; exact copies are always found. Items of fewer than five words are
    found as exact copies only, so an item of one common word is found in every text with that word.
    Null texts and texts without words match nothing.

    The items travel to every task, ``CHARS_PER_PASS`` characters at a time; a larger
    benchmark takes more passes over the documents.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    passes = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / CHARS_PER_PASS) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))

    def found(number: int) -> DataFrame:
        index = ItemIndex.build([tuple(row) for row in items.where(part == number).distinct().collect()], recall)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, texts in slices(batches):
                numbered = [(doc_id, index.numbers(text)) for doc_id, text in zip(doc_ids, texts, strict=True)]
                yield record_batch(_leaks(numbered, index) if index.items else [], LEAKS)

        return docs.select("doc_id", "text").mapInArrow(task, from_arrow_schema(LEAKS))

    return reduce(DataFrame.unionByName, map(found, range(passes)))
