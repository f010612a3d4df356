"""Typing and cleaning rules on hand-built edge values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from retail_mart import functions as rf


def _apply(spark, values, fn, ansi=True):
    spark.conf.set("spark.sql.ansi.enabled", str(ansi).lower())
    try:
        df = spark.createDataFrame([(v,) for v in values], "x string")
        return [r[0] for r in df.select(fn(F.col("x"))).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_int(spark, ansi):
    values = ["7", "+7", "-4", "007", " 7", "7 ", "#8", "1.5", "3000000000", "", None, "x"]
    assert _apply(spark, values, rf.strict_int, ansi) == [7, 7, -4, 7, None, None, None, None, None, None, None, None]


@pytest.mark.parametrize("ansi", [True, False])
def test_lenient_int(spark, ansi):
    values = ["007", "1.5", " 12", "7.", "+7", "0", "-4", "7x", "1e3", "3000000000", "", None, ".5"]
    assert _apply(spark, values, rf.lenient_int, ansi) == [7, 1, 12, 7, 7, 0, -4, None, None, None, None, None, None]


def test_digits_only(spark):
    values = ["c-13", "013", "n/a", "1,204", "-15", "12.50", None, "27 12"]
    assert _apply(spark, values, rf.digits_only) == ["13", "013", "", "1204", "15", "1250", None, "2712"]


def test_digits_only_is_idempotent(spark):
    values = ["c-13", "a1b2", "", None, "12.5"]
    once = _apply(spark, values, rf.digits_only)
    assert _apply(spark, once, rf.digits_only) == once


@pytest.mark.parametrize("ansi", [True, False])
def test_digits_to_int(spark, ansi):
    assert _apply(spark, ["#8", "n/a", "99999999999", None, "12"], rf.digits_to_int, ansi) == [8, None, None, None, 12]


def test_title_case(spark):
    values = ["PORT ALBA", "saint-rémy", "o'hara bay", "  ÉCOLE  x", "élan\tvital", None, "   "]
    expected = ["Port Alba", "Saint-rémy", "O'hara Bay", "  École  X", "Élan\tvital", None, "   "]
    assert _apply(spark, values, rf.title_case) == expected
    assert _apply(spark, expected, rf.title_case) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_date(spark, ansi):
    values = ["2020-03-04", "2022-7-4", "2020-03-04 10:00:00", "2021-02-30", "03/04/2021", "2024-07-32",
              "yesterday", "2020", None, ""]
    d = dt.date
    expected = [d(2020, 3, 4), d(2022, 7, 4), d(2020, 3, 4), None, None, None, None, None, None, None]
    assert _apply(spark, values, rf.parse_date, ansi) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_decimal(spark, ansi):
    values = ["7.0", "-2.125", " 4", "1.2345", "1.2355", "many", "1e3", "4,5", "", None, "0.0",
              "12345678901234567890"]
    D = decimal.Decimal
    expected = [D("7.000"), D("-2.125"), D("4.000"), D("1.235"), D("1.236"), None, None, None, None, None,
                D("0.000"), None]
    assert _apply(spark, values, rf.parse_decimal, ansi) == expected


def test_parse_flag(spark):
    values = ["True", " yes ", "Y", "1", "t", "FALSE", "no", "n", "0", "F", "maybe", "", None]
    expected = [True, True, True, True, True, False, False, False, False, False, None, None, None]
    assert _apply(spark, values, rf.parse_flag) == expected


def test_priority_rank(spark):
    values = ["National", "Regional", "Local", "national", "Local ", None]

    def rank(c):
        return rf.priority_rank(c, ("National", "Regional", "Local"))

    assert _apply(spark, values, rank) == [1, 2, 3, 4, 4, 4]


def test_date_keys_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 1),), (dt.date(2018, 12, 31),), (None,)], "d date")
    rows = df.select(
        rf.date_key("d"), rf.date_key_in_range("d", "2019-01-01", "2024-07-16"), rf.iso_weekday("d"),
        rf.week_start("d"), rf.month_start("d"),
    ).collect()
    assert tuple(rows[0]) == (20240701, 20240701, 1, dt.date(2024, 7, 1), dt.date(2024, 7, 1))
    assert rows[1][1] == -1 and rows[1][2] == 1
    assert rows[2][1] == -1


def test_utc_day_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(rf.utc_day("t")).collect()[0][0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_command_line_lists_and_runs_a_job(spark, data_dir, scratch_dir):
    from retail_mart.__main__ import job_names, main

    assert "daily_sales_by_store" in job_names() and "run_all_loads" in job_names()
    out = f"{scratch_dir}/family_counts"
    assert main(["family_item_counts", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_dates_are_read_without_a_format_parser(spark):
    rows = spark.createDataFrame([("2021-2-3",), ("2021-02-30",), ("2021-02-03 10:11",)], "d string").select(rf.parse_date("d").alias("d"))
    assert "gettimestamp" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert [str(r.d) for r in rows.collect()] == ["2021-02-03", "None", "2021-02-03"]
