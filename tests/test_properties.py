"""Typing rules against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retail_mart import functions as rf

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
TEXT = st.lists(st.text(alphabet="0123456789+-. ,xe/:T", max_size=12), min_size=50, max_size=120)


def _spark_values(spark, values, fn):
    """`fn` applied by Spark to each value, in input order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[1] for r in sorted(df.select("i", fn(F.col("x"))).collect())]


def _in_range(n: int) -> int | None:
    return n if INT_MIN <= n <= INT_MAX else None


def strict_int(s: str) -> int | None:
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all(c in "0123456789" for c in body):
        return None
    return _in_range(int(s))


def lenient_int(s: str) -> int | None:
    t = s.strip(" ")
    sign = ""
    if t[:1] in "+-":
        sign, t = t[:1], t[1:]
    whole, dot, frac = t.partition(".")
    if not whole or not all(c in "0123456789" for c in whole):
        return None
    if dot and not all(c in "0123456789" for c in frac):
        return None
    return _in_range(int(sign + whole))


def digits_only(s: str) -> str:
    return "".join(c for c in s if c in "0123456789")


def parse_decimal(s: str) -> decimal.Decimal | None:
    t = s.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    whole, dot, frac = body.partition(".")
    if not whole or not all(c in "0123456789" for c in whole):
        return None
    if dot and (not frac or not all(c in "0123456789" for c in frac)):
        return None
    value = decimal.Decimal(t).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < decimal.Decimal(10) ** 15 else None


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(TEXT)
def test_strict_int_matches_rule(spark, values):
    assert _spark_values(spark, values, rf.strict_int) == [strict_int(v) for v in values]


@SETTINGS
@given(TEXT)
def test_lenient_int_matches_rule(spark, values):
    assert _spark_values(spark, values, rf.lenient_int) == [lenient_int(v) for v in values]


@SETTINGS
@given(TEXT)
def test_digits_only_matches_rule(spark, values):
    assert _spark_values(spark, values, rf.digits_only) == [digits_only(v) for v in values]


@SETTINGS
@given(TEXT)
def test_parse_decimal_matches_rule(spark, values):
    assert _spark_values(spark, values, rf.parse_decimal) == [parse_decimal(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.booleans(),
                          st.booleans()), min_size=50, max_size=120))
def test_parse_date_matches_calendar(spark, parts):
    texts, expected = [], []
    for year, month, day, pad, with_time in parts:
        m, d = (f"{month:02d}", f"{day:02d}") if pad else (str(month), str(day))
        texts.append(f"{year}-{m}-{d}" + (" 10:30:00" if with_time else ""))
        try:
            expected.append(dt.date(year, month, day))
        except ValueError:
            expected.append(None)
    assert _spark_values(spark, texts, rf.parse_date) == expected
