"""Calendar helpers: surrogate date keys, ISO weekdays and arrival days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """yyyymmdd as an integer (year*10000 + month*100 + day)."""
    c = _col(c)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def date_key_in_range(c: Column | str, start: str, end: str) -> Column:
    """`date_key` when the date lies in [start, end], else -1 (also for NULL dates)."""
    c = _col(c)
    inside = c.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return F.when(inside, date_key(c)).otherwise(F.lit(-1))


def iso_weekday(c: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(_col(c)) + 1


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
