"""Language prediction: parsing against a plain search, and accuracy on documents kept aside."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paddock.llm import language, queries

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, score STRING, number INT"


def phrases_by_search(text: str, sample: str) -> int:
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_phrases_are_the_longest_known_stretches():
    rng = random.Random(8)
    for _ in range(300):
        sample = "".join(rng.choices("abc ", k=rng.randint(0, 60)))
        text = "".join(rng.choices("abcd ", k=rng.randint(0, 60)))
        start = language.suffix_automaton(sample)
        assert language.count_phrases(text, start) == phrases_by_search(text, sample)


def test_held_out_documents_get_their_language(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).join(labels, "doc_id")
    right = found.groupBy("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double")).alias("share"), F.count("*").alias("n"))
    shares = {row.held_out: row for row in right.collect()}
    assert shares[True].n > 3000 and shares[True].share > 0.995
    assert found.where(~F.col("score").between(0, 1)).count() == 0


def test_odd_rows(spark):
    """Made-up words of two invented languages, with null, blank, long and repeated rows."""
    rng = random.Random(9)
    syllables = {"aa": ["ba", "do", "ki"], "bb": ["schr", "eut", "ölp"]}

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(words))

    rows = [(n, text(lang, 40), lang) for n, lang in enumerate(["aa", "aa", "bb"] * 20)]
    rows += [(100, None, "aa"), (101, "12 - 34²", "bb"), (102, "", "cc"), (None, text("bb", 9), "dd"), (103, text("bb", 50_000), None)]
    rows += [(104, text("aa", 9).upper(), None)] * 2
    docs = spark.createDataFrame([(*row, "own", 7) for row in rows], SCHEMA).repartition(3)
    model = language.learn_languages(docs, max_chars=8_000)
    assert model.languages == ("aa", "bb") and max(map(len, model.samples)) <= 4_000
    found = language.predict_languages(docs, model).collect()
    got = {row.doc_id: row.lang_pred for row in found}
    assert len(found) == len(rows)
    assert got == {**{n: lang for n, _, lang in rows if n is not None and n < 100}, 100: "und", 101: "und", 102: "und", None: "bb", 103: "bb", 104: "aa"}
    nothing = language.learn_languages(docs.limit(0))
    assert {row.lang_pred for row in language.predict_languages(docs, nothing).collect()} == {"und"}
