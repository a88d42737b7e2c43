"""Language of a text by how few phrases of each language's own texts it takes to write it.

For each language a suffix automaton holds every stretch of a sample of labelled texts. A text
is parsed into phrases, each the longest one that occurs in the sample. Texts in the same
language need fewer and longer phrases than others.
"""

from __future__ import annotations

import functools
import math
import re
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.rows import flat_map

#: The prediction for texts without any letter.
UNDETERMINED = "und"
#: No text fills more than this part of a language's sample.
LEAST_TEXTS = 20
#: Characters whose parse tells which language to count first.
OPENING = 300
#: A language that takes so many more bits than another has no share in its certainty.
NEGLIGIBLE = 40.0
OTHER_THAN_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """The text in lower case, with one space for everything between words; empty without a letter."""
    plain = OTHER_THAN_LETTERS.sub(" ", unicodedata.normalize("NFC", text or "").lower())
    return plain if any(map(str.isalpha, set(plain))) else ""


def suffix_automaton(text: str) -> dict[str, dict]:
    """The first state of an automaton that reads exactly the stretches of ``text``.

    A state is a map from the next character to the next state.
    """
    states: list[dict] = [{}]
    lengths, links = [0], [-1]
    last = 0
    for character in text:
        new = len(states)
        states.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state, last = last, new
        while state >= 0 and character not in states[state]:
            states[state][character] = new
            state = links[state]
        if state < 0:
            continue
        following = states[state][character]
        if lengths[following] == lengths[state] + 1:
            links[new] = following
            continue
        # the shorter stretches that end here part from the longer ones
        copy = len(states)
        states.append(states[following].copy())
        lengths.append(lengths[state] + 1)
        links.append(links[following])
        links[following] = links[new] = copy
        while state >= 0 and states[state].get(character) == following:
            states[state][character] = copy
            state = links[state]
    for state in states:
        for character, following in state.items():
            state[character] = states[following]
    return states[0]


def count_phrases(text: str, start: dict[str, dict], enough: float = math.inf) -> int:
    """How many longest known stretches, or unknown characters, ``text`` divides into.

    Counting ends beyond ``enough``.
    """
    phrases, state = 0, start
    for character in text:
        following = state.get(character)
        if following is None:
            phrases += 1
            if phrases > enough:
                return phrases
            following = start if state is start else start.get(character)
            if following is None:
                phrases += 1
                following = start
        state = following
    return phrases + (state is not start)


@functools.cache
def automata(samples: tuple[str, ...]) -> list[dict]:
    """Built once in each Python worker."""
    return [suffix_automaton(sample) for sample in samples]


@dataclass(frozen=True)
class LanguageModel:
    """Samples of each language's texts, the language with most documents first."""

    languages: tuple[str, ...]
    samples: tuple[str, ...]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is (0 to 1); ties go to the language with more documents."""
        plain = letters_only(text)
        if not plain or not self.languages:
            return UNDETERMINED, 0.0
        # naming a phrase takes more bits in a longer sample
        costs = [math.log2(len(sample) + 1) for sample in self.samples]
        starts = automata(self.samples)
        opening = [count_phrases(plain[:OPENING], start) * cost for start, cost in zip(starts, costs, strict=True)]
        bits, least = [math.inf] * len(costs), math.inf
        # the likeliest language first: the others need not be counted far beyond it
        for n in sorted(range(len(costs)), key=opening.__getitem__):
            bits[n] = count_phrases(plain, starts[n], (least + NEGLIGIBLE) / costs[n]) * costs[n]
            least = min(least, bits[n])
        return self.languages[bits.index(least)], 1 / sum(2 ** max(least - other, -1000.0) for other in bits)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept for measuring: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learn_languages(docs: DataFrame, max_documents: int = 200, max_chars: int = 200_000) -> LanguageModel:
    """A model of every value of ``lang`` among the documents that are not held out.

    It holds at most ``max_chars`` characters, shared equally by the languages, of at most
    ``max_documents`` texts of each. Rows without an id, a language or a letter teach nothing, and
    equal texts count once. ``docs`` has ``doc_id``, ``text`` and ``lang``.
    """
    usable = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & ~held_out())
    ids = usable.select("lang", "doc_id").distinct()
    counts = {row["lang"]: row["count"] for row in ids.groupBy("lang").count().collect()}
    share = max_chars // max(len(counts), 1)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ids.withColumn("number", F.row_number().over(order)).where(F.col("number") <= max_documents)
    rows = usable.select("lang", "doc_id", F.left("text", F.lit(share // LEAST_TEXTS)).alias("text")).join(F.broadcast(chosen), ["lang", "doc_id"])
    first = rows.groupBy("lang", "number").agg(F.max("text").alias("text"))
    samples: dict[str, dict[str, None]] = {}
    for lang, _, text in sorted(first.where(F.col("text").isNotNull()).collect()):
        if plain := letters_only(text):
            samples.setdefault(lang, {})[plain] = None
    learned = sorted(samples, key=lambda lang: (-counts[lang], lang))
    return LanguageModel(tuple(learned), tuple("\n".join(samples[lang])[:share] for lang in learned))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``, from ``text`` alone.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts if nothing
    was learned. Repeated rows get a row each; other columns are ignored.
    """

    def prepare() -> Callable[[int | None, str | None], Iterable[tuple]]:
        return lambda doc_id, text: [(doc_id, *model.predict(text))]

    schema = pa.schema({"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64()})
    return flat_map(docs.select("doc_id", "text"), prepare, schema)
