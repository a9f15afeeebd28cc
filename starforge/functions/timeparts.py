"""Epoch conversion and calendar fields.

Event times are epoch milliseconds (UTC). They become zone-less timestamps at whole seconds, so no
session time zone can shift an hour or a day. Calendar numbering: ISO 8601 week, calendar year,
and weekday with Sunday 0 through Saturday 6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts: str | Column) -> Column:
    """1970-01-01 00:00:00 plus floor(ts / 1000) seconds, as TIMESTAMP_NTZ.

    ``ts - pmod(ts, 1000)`` floors to the second exactly (negative values too), so the
    milliseconds are dropped without integer-division rounding or floating point.
    """
    ms = _col(ts)
    return F.timestamp_add("MILLISECOND", ms - F.pmod(ms, F.lit(1000)), _epoch())


def extract_hour(t: str | Column) -> Column:
    return F.hour(_col(t))


def extract_day(t: str | Column) -> Column:
    return F.dayofmonth(_col(t))


def extract_week(t: str | Column) -> Column:
    """ISO 8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(t))


def extract_month(t: str | Column) -> Column:
    return F.month(_col(t))


def extract_year(t: str | Column) -> Column:
    """Calendar year (not the ISO week-year)."""
    return F.year(_col(t))


def extract_weekday(t: str | Column) -> Column:
    """Sunday 0 through Saturday 6 (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(_col(t)) - F.lit(1)


def calendar_fields(t: str | Column = "start_time") -> list[Column]:
    """The six calendar columns of the time dimension, in table order."""
    return [
        extract_hour(t).alias("hour"),
        extract_day(t).alias("day"),
        extract_week(t).alias("week"),
        extract_month(t).alias("month"),
        extract_year(t).alias("year"),
        extract_weekday(t).alias("weekday"),
    ]
