from __future__ import annotations

from pyspark.sql import functions as F

from paddock.functions import (
    USA_VARIANTS,
    canonicalize,
    full_name,
    lap_time_ms,
    millis_to_seconds,
    to_date,
    to_double,
    to_int,
)


def column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_country_variants_map_to_usa(spark):
    raw = [f"  {v.upper()} " for v in USA_VARIANTS] + [v.title() for v in USA_VARIANTS]
    assert values(column(spark, raw), canonicalize("v", USA_VARIANTS, "USA")) == ["USA"] * len(raw)


def test_country_other_values_unchanged(spark):
    raw = ["U.S.A.", " UK ", "\tusa", "united  states", "usa ", None]
    assert values(column(spark, raw), canonicalize("v", USA_VARIANTS, "USA")) == raw


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ada", "Arden"), (None, "Birk"), ("Cé", None), (" Di ", "Dune")], "a string, b string")
    assert values(df, full_name("a", "b")) == ["Ada Arden", None, None, " Di  Dune"]


def test_to_int_truncates_and_nulls(spark):
    raw = ["7", "3.7", "-3.7", "\\N", "pit", "", " 12 ", None, "99999999999"]
    assert values(column(spark, raw), to_int("v")) == [7, 3, -3, None, None, None, 12, None, None]


def test_to_double_and_seconds(spark):
    assert values(column(spark, ["+5.478", "\\N", "x"]), to_double("v")) == [5.478, None, None]
    df = column(spark, [1500, 98109, None], "v int")
    assert values(df, millis_to_seconds("v")) == [1.5, 98.109, None]


def test_to_date_strict(spark):
    import datetime as dt

    raw = ["2021-03-05", "\\N", "2021-13-01", "yesterday", None]
    assert values(column(spark, raw), to_date("v")) == [dt.date(2021, 3, 5), None, None, None, None]


def test_lap_time_parsing(spark):
    raw = ["1:23.456", " 1:23.456 ", "12:05.001", "1:60.000", "1:23.45", "83.456", "", "\\N", None, "1:2.345"]
    expect = [83456, 83456, 725001, None, None, None, None, None, None, None]
    assert values(column(spark, raw), lap_time_ms("v")) == expect


def test_functions_stay_in_the_jvm(spark):
    df = column(spark, ["1:23.456"]).select(lap_time_ms("v"), to_int(F.lit("3")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_only_text_in_the_shape_of_a_number_is_one(spark):
    from paddock.functions.scalar import to_double, to_int

    texts = ["12D", "7f", "0x1p3", "NaN", "Infinity", "", "1.2.3", "\\N", None, "3.7", "1e3", "+5", "-2", " 8 ", ".5"]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string").orderBy("n")
    got = [(r[0], r[1]) for r in rows.select(to_int("t"), to_double("t")).collect()]
    assert got == [(None, None)] * 9 + [(3, 3.7), (1000, 1000.0), (5, 5.0), (-2, -2.0), (8, 8.0), (0, 0.5)]
