"""Misspelt names against a comparison of every question with every name."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_all_close_names_are_found(spark):
    """Made-up names with letters of several bytes, short and long ones."""
    rng = random.Random(11)
    letters = "abé ß日"
    known = {("race" if n % 2 else "driver", "".join(rng.choices(letters, k=rng.randint(0, 9)))) for n in range(150)}
    known |= {("race", "long " * 30)}
    asked = {"".join(rng.choices(letters, k=rng.randint(0, 9))) for _ in range(80)} | {"long " * 29 + "lng "}
    questions = spark.createDataFrame([(text,) for text in [*asked, *asked, None]], "asked STRING")
    found = names.find_names(questions, spark.createDataFrame(sorted(known), "kind STRING, name STRING"))
    want = {(text, kind, name, distance(text, name)) for text in asked for kind, name in known}
    got = found.collect()
    assert len(got) == len({tuple(row) for row in got})
    assert {tuple(row) for row in got} == {row for row in want if row[3] <= 2}


def test_questions_as_people_type_them(spark, sf_small):
    driver = spark.read.parquet(f"{sf_small}/drivers.parquet").where(F.col("forename").isNotNull() & F.col("surname").isNotNull()).first()
    typed = f"  {driver.forename.strip().upper()}  {driver.surname.strip()}z "
    found = jobs.find_names(spark, sf_small, [typed]).where("kind = 'driver' AND errors = 1").collect()
    assert len(found) == 1 and found[0].name == found[0].asked[:-1]
