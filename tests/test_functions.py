import datetime as dt

import pytest

from stayflow import functions as sf


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "text, years",
    [
        ("31 Th 4 Bl 13 Hr", 31.3689), ("13 hr", 0.0356), ("4 Bln", 0.3333), ("1.5 Th", 5.0), ("-3 Th", 3.0),
        ("2 Th 13 Hari", 2.0), ("45.123456", 45.123456), ("31 Tahun", None), ("?", None), ("nan", None),
        ("1d", None), ("", None), (None, None), ("  7 th\t", 7.0), ("9Th9Bl", 9.75), ("3 Th 2 Bl 1 Hr 3 Th", 3.1694),
    ],
)
def test_parse_age(spark, text, years):
    assert one(spark, sf.parse_age("s"), text) == years


@pytest.mark.parametrize("text, years, imputed", [("31 Tahun", 0.0, True), ("?", 0.0, True), (None, 0.0, True), ("45", 45.0, False)])
def test_parse_age_lenient(spark, text, years, imputed):
    assert one(spark, sf.parse_age_lenient("s"), text) == years
    assert one(spark, sf.age_imputed("s"), text) == imputed


def test_stay_days_floors(spark):
    df = spark.createDataFrame(
        [("2024-01-01 20:00:00", "2024-01-02 08:00:00"), ("2024-01-01 20:00:00", "2024-01-01 08:00:00")], "a string, b string"
    )
    got = [r.d for r in df.select(sf.stay_days(sf.parse_timestamp("a"), sf.parse_timestamp("b")).alias("d")).collect()]
    assert got == [0, -1]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01 10:11:12", dt.datetime(2024, 3, 1, 10, 11, 12)), ("2024-03-01T10:11:12", dt.datetime(2024, 3, 1, 10, 11, 12)),
        ("01/03/2024 10:11", dt.datetime(2024, 3, 1, 10, 11)), ("2024-02-30 10:00:00", None), ("-", None), ("", None),
        ("belum diisi", None), ("2024-3-1 10:11:12", None), (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, sf.parse_timestamp("s"), text) == expected


@pytest.mark.parametrize("los, cls", [(0, 0), (2, 0), (3, 1), (5, 1), (6, 2), (None, None)])
def test_stay_class(spark, los, cls):
    assert one(spark, sf.stay_class("s"), los, "s int") == cls


@pytest.mark.parametrize("code, chapter", [(" j18.9", "J"), ("", None), (None, None), ("\xa0o12", "O")])
def test_code_chapter(spark, code, chapter):
    assert one(spark, sf.code_chapter("s"), code) == chapter


def test_strip_matches_python(spark):
    samples = [" \t\xa0a b　 ", " x ", "   ", "\x1ck\x1f", "inner  space"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.r for r in df.select(sf.strip_text("s").alias("r")).collect()]
    assert got == [s.strip() for s in samples]


def test_age_from_parts_bounds(spark):
    df = spark.createDataFrame([(31, 4, 13), (121, 0, 0), (1, 12, 0), (0, 0, 31)], "y int, m int, d int")
    got = [r.a for r in df.select(sf.age_from_parts("y", "m", "d").alias("a")).collect()]
    assert got == [31.3689, None, None, None]


def test_period_label_and_weekday(spark):
    assert one(spark, sf.period_label("s"), "2024-03") == "Maret 2024"
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 1, 0),)], "t timestamp_ntz")
    assert df.select(sf.weekday_name("t").alias("w")).collect()[0].w == "Senin"


def test_percent_half_even(spark):
    assert one(spark, sf.as_percent("s", 1), 0.12345, "s double") == 12.3
    assert one(spark, sf.as_percent("s", 1), 0.00125, "s double") == 0.1
    assert one(spark, sf.as_percent("s", 1), 0.0025, "s double") == 0.2
