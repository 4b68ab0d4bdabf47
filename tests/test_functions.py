"""Cleaning and typing expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    COURSE_CODE_PATTERN,
    QUALIFICATION_LEVELS,
    SCORE_PLACEHOLDERS,
    batch_time,
    blank_to_null,
    concat_strict,
    fails_pattern,
    flag_to_bool,
    priority_of,
    sentinel_to_null,
    title_case,
    to_decimal,
    to_int,
    to_iso_date,
    to_long,
    to_text,
    trim_text,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_spaces_only(spark):
    assert one_column(spark, ["  a b  ", "\ta\t", "", None], trim_text) == ["a b", "\ta\t", "", None]


def test_blank_to_null(spark):
    assert one_column(spark, ["  ", "", " x ", None], blank_to_null) == [None, None, "x", None]


def test_title_case_capitalises_every_alphanumeric_run(spark):
    values = ["full-time", "PART-TIME", "full time", "o'neil_x", "2nd-year", "", None, "élan-vital"]
    expected = ["Full-Time", "Part-Time", "Full Time", "O'Neil_X", "2nd-Year", "", None, "Élan-Vital"]
    assert one_column(spark, values, title_case) == expected


def test_sentinels_become_null_in_any_case_and_padding(spark):
    values = ["NULL", " nil ", "n/a", "", "  ", "70.5", None]
    out = one_column(spark, values, lambda c: sentinel_to_null(c, SCORE_PLACEHOLDERS))
    assert out == [None, None, None, None, None, "70.5", None]


def test_flags(spark):
    values = ["Y", " y ", "n", "?", "", None, "yes"]
    assert one_column(spark, values, lambda c: flag_to_bool(c, "Y", "N")) == [True, True, False, None, None, None, None]
    values = ["1", " 1", "0", "2", "yes", None]
    out = one_column(spark, values, lambda c: flag_to_bool(c, "1", "0", upper=False))
    assert out == [True, True, False, None, None, None]


def test_strict_numbers(spark):
    assert one_column(spark, ["7", None], to_int) == [7, None]
    assert one_column(spark, ["12345678901234"], to_long) == [12345678901234]
    assert one_column(spark, ["70", "5.5", "1.005", "-1.005"], lambda c: to_decimal(c, 5, 2)) == [
        Decimal("70.00"),
        Decimal("5.50"),
        Decimal("1.01"),
        Decimal("-1.01"),
    ]


@pytest.mark.parametrize(
    ("value", "expr"),
    [("1.5", to_int), ("abc", to_long), ("1000.00", lambda c: to_decimal(c, 5, 2)), ("2025-02-30", to_iso_date),
     ("2025-3-5", to_iso_date), ("2025-03-05 junk", to_iso_date), ("2025", to_iso_date)],
)
def test_strict_casts_fail_the_job(spark, value, expr):
    with pytest.raises(Exception, match="cannot convert"):
        one_column(spark, [value], expr)


def test_dates(spark):
    assert one_column(spark, ["2025-03-05", None], to_iso_date) == [dt.date(2025, 3, 5), None]


def test_to_text(spark):
    df = spark.createDataFrame([(Decimal("70"), True, 12)], "d decimal(5,2), b boolean, i bigint")
    assert tuple(df.select(to_text("d"), to_text("b"), to_text("i")).first()) == ("70.00", "true", "12")


def test_concat_strict_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None)], "a string, b string")
    assert [r[0] for r in df.select(concat_strict(" ", "a", "b")).collect()] == ["Ann Lee", None]


def test_priority(spark):
    values = ["Bachelor", "Year 12", "year 12", "Masters", None, "Certificate III"]
    out = one_column(spark, values, lambda c: priority_of(c, QUALIFICATION_LEVELS, 99))
    assert out == [1, 5, 99, 99, 99, 4]


def test_code_format_rejects_trailing_newline_and_case(spark):
    values = ["NRU-MED1", "NRU-MED1\n", "nru-med1", "NRU_MED1", "", "AB-CD123", "ABCDE-MED1", None]
    out = one_column(spark, values, lambda c: fails_pattern(c, COURSE_CODE_PATTERN))
    assert out == [False, True, True, True, True, False, True, None]


def test_batch_time_is_zone_less(spark):
    row = spark.range(1).select(batch_time("2026-01-01 00:00:00").alias("t")).first()
    assert row["t"] == dt.datetime(2026, 1, 1)


def test_strict_casts_fail_even_without_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="cannot convert"):
            one_column(spark, ["12x"], to_int)
        with pytest.raises(Exception, match="cannot convert"):
            one_column(spark, ["2025-13-01"], to_iso_date)
        assert one_column(spark, [" 7 "], lambda c: to_int(trim_text(c))) == [7]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
