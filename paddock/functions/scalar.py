"""Scalar column functions for cleaning and labelling racing data.

Every function returns a ``Column`` made of built-in expressions. Conversions
use ``try_cast`` so that a malformed value becomes NULL instead of failing the
job, which matters under Spark's ANSI mode: one bad cell in a 100 TB load must
not abort the whole write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source files write a missing value as these two characters.
MISSING_TOKEN = "\\N"

# Spellings of the United States that the circuits load maps to "USA". They are
# compared after trimming U+0020 spaces and lower-casing.
USA_VARIANTS = ("usa", "united states", "u.s.", "u.s.a", "us", "united states of america")

# A lap or session time written as M:SS.mmm: minutes, two-digit seconds below 60
# and exactly three decimals, optionally surrounded by spaces.
LAP_TIME_PATTERN = r"^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """NULL where the value is exactly the missing token; other text unchanged."""
    c = _col(c)
    return F.nullif(c, F.lit(MISSING_TOKEN))


# What counts as a number in text: digits with an optional sign, point and exponent.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number_text(c: str | Column) -> Column:
    """The text where it has the shape of a number, else NULL (``12D``, ``NaN``, ``0x1F``)."""
    text = _col(c).cast("string")
    return F.when(text.rlike(NUMBER), text)


def to_double(c: str | Column) -> Column:
    """The number the text reads as, or NULL."""
    return _number_text(c).try_cast("double")


def _to_integral(c: str | Column, target: str) -> Column:
    # Integral text is read exactly; other numeric text (such as "3.7") goes
    # through double and is truncated toward zero.
    text = _number_text(c)
    return F.coalesce(text.try_cast(target), text.try_cast("double").try_cast(target))


def to_int(c: str | Column) -> Column:
    """A 32-bit integer read from text, truncated toward zero; NULL if not a number."""
    return _to_integral(c, "int")


def to_bigint(c: str | Column) -> Column:
    """A 64-bit integer read from text, truncated toward zero; NULL if not a number."""
    return _to_integral(c, "bigint")


def to_date(c: str | Column) -> Column:
    """A date read from yyyy-MM-dd text; NULL for the missing token or other text."""
    return F.try_to_date(missing_to_null(_col(c).cast("string")), "yyyy-MM-dd")


def canonicalize(c: str | Column, variants, label: str) -> Column:
    """``label`` where the space-trimmed, lower-cased value is one of ``variants``;
    otherwise the original value, untrimmed. NULL stays NULL."""
    c = _col(c)
    key = F.lower(F.trim(c, F.lit(" ")))
    return F.when(key.isin(list(variants)), F.lit(label)).otherwise(c)


def full_name(first: str | Column, last: str | Column) -> Column:
    """Forename, one space, surname, as stored; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def millis_to_seconds(c: str | Column) -> Column:
    """Milliseconds as unrounded floating-point seconds."""
    return _col(c).try_cast("double") / F.lit(1000.0)


def lap_time_ms(c: str | Column) -> Column:
    """Milliseconds of an M:SS.mmm time; NULL for anything of another shape."""
    c = _col(c).cast("string")
    ok = c.rlike(LAP_TIME_PATTERN)
    minutes = F.regexp_extract(c, LAP_TIME_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(c, LAP_TIME_PATTERN, 2).try_cast("bigint")
    thousandths = F.regexp_extract(c, LAP_TIME_PATTERN, 3).try_cast("bigint")
    # try_ arithmetic: an absurd minute count gives NULL, not an overflow error.
    total = F.try_add(
        F.try_add(F.try_multiply(minutes, F.lit(60000)), F.try_multiply(seconds, F.lit(1000))),
        thousandths,
    )
    return F.when(ok, total.try_cast("int"))
