"""Cleaning expressions on hand-built edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.bins import band_index
from quarry.functions.dates import hour_of, parse_date, parse_month
from quarry.functions.numbers import coerce_numeric, money_sum, plain_decimal
from quarry.functions.text import canonical_station, normalize_code, repair_text, snake_case, strip_ws


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_station_names(spark):
    got = one_col(spark, ["KENNEDY BD STATION", "UNION STATION TO KING", "X STATION ", "Finch Station",
                          "SHEPPARD YUS STATION", "ST GEORGE", None, "  union station  "],
                  canonical_station)
    assert got == ["KENNEDY", "UNION STATION", "X STATION", "FINCH", "SHEPPARD", "ST GEORGE", None,
                   "UNION STATION"]


def test_repair_text(spark):
    broken = "FIRE INCIDENT â\u0080\u0093 SIGNAL"
    quoted = "â\u0080\u009cDOORâ\u0080\u009d PROBLEM "
    got = one_col(spark, [broken, "WEATHER – ZONE", quoted, "CAFÉ NOTE", None], repair_text)
    assert got == ["FIRE INCIDENT - SIGNAL", "WEATHER - ZONE", "DOOR PROBLEM", "CAFÉ NOTE", None]


def test_white_space_is_unicode_aware(spark):
    assert one_col(spark, [" yu\t", "YU ", "b d"], normalize_code) == ["YU", "YU", "BD"]
    assert one_col(spark, ["  a b \t"], strip_ws) == ["a b"]


def test_dates(spark):
    got = one_col(spark, ["1/5/2020", "01/05/2020", "2020-01-05", "2/30/2021", "13/1/2020", "", None, "TBD"],
                  parse_date)
    assert got == [dt.date(2020, 1, 5)] * 3 + [None] * 5
    def log_formats(c):
        return parse_date(c, ("yyyy-MM-dd", "MM/dd/yyyy"))

    assert one_col(spark, ["12/01/2022", "1/5/2020", "2024-02-29"], log_formats) == [
        dt.date(2022, 12, 1), None, dt.date(2024, 2, 29)]
    assert one_col(spark, ["2021-13", "2021-01", "2021-1", None], parse_month) == [
        None, dt.date(2021, 1, 1), None, None]


def test_hours(spark):
    got = one_col(spark, ["07:10", "7:10", "24:05", "noon", "7h15", "-1:00", "", None, "23:59", "0:00"], hour_of)
    assert got == [7, 7, None, None, None, None, None, None, 23, 0]


def test_numbers(spark):
    assert one_col(spark, ["1,234", " 12.5 ", "NaN", "-", "", None, "7"],
                   lambda c: coerce_numeric(c, ",")) == [1234.0, 12.5, None, None, None, None, 7.0]
    assert one_col(spark, ["29.85", " ", "1,234.50", None, "100", ".5", "1e3"], plain_decimal) == [
        29.85, None, None, None, 100.0, 0.5, None]


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.15,), (2.0005,)], "v double").repartition(3)
    assert df.agg(money_sum("v")).first()[0] == 2.4505


def test_tenure_bands(spark):
    got = one_col(spark, [0, 1, 6, 7, 12, 13, 24, 48, 72, 73, None], band_index, "int")
    assert got == [None, 1, 1, 2, 2, 3, 3, 4, 5, None, None]


def test_snake_case():
    assert snake_case(" Order ID ") == "order_id"
    assert snake_case("Sub-Category") == "sub_category"
