"""Races and drivers found by name although the name is misspelt."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.functions.scalar import full_name

#: Typing errors that :func:`find_names` can bridge.
MOST_ERRORS = 2


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Letters and their accents as one character each; Spark has no function for it."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def plain(name: str | Column) -> Column:
    """A name in lower case, with single spaces inside and none around."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def known_names(races: DataFrame, drivers: DataFrame) -> DataFrame:
    """``kind`` and ``name`` of everything that can be asked for, each name once in plain form."""
    named = races.select(F.lit("race").alias("kind"), plain("name").alias("name")).unionByName(
        drivers.select(F.lit("driver").alias("kind"), plain(full_name("forename", "surname")).alias("name"))
    )
    # few distinct names are left for Python
    return named.where(F.col("name").isNotNull()).distinct().withColumn("name", composed("name")).distinct()


def _with_letters_left_out(text: Column) -> Column:
    """Checksums of the text and of every text that lacks one or two of its characters."""
    n = F.length(text)

    def without(first: Column) -> Column:
        # positions behind the end leave nothing out
        return F.transform(
            F.sequence(first + 1, n + 2),
            lambda second: F.xxhash64(
                F.concat(F.substring(text, F.lit(1), first - 1), F.substring(text, first + 1, second - first - 1), F.substring(text, second + 1, n))
            ),
        )

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), n + 1), without)))


def find_names(questions: DataFrame, names: DataFrame) -> DataFrame:
    """``asked``, ``kind``, ``name`` and ``errors`` of all names at most two typing errors from a question.

    ``questions`` has ``asked``, in the plain form of :func:`known_names`. An error is a character added, left
    out or replaced. Two texts that close have a text in common once up to two characters are
    left out of each, so questions and names meet by an equality join on these texts, and only those that
    meet are compared. A text of n characters has about n * n / 2 entries.
    """
    asked = questions.where(F.col("asked").isNotNull()).select("asked").distinct()
    index = names.select("kind", "name", F.explode(_with_letters_left_out(F.col("name"))).alias("entry"))
    entries = asked.select("asked", F.explode(_with_letters_left_out(F.col("asked"))).alias("entry"))
    met = entries.join(index, "entry").select("asked", "kind", "name").distinct()
    return met.withColumn("errors", F.levenshtein("asked", "name")).where(F.col("errors") <= MOST_ERRORS)
