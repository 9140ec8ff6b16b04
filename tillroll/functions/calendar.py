"""Calendar buckets: sale day, month start, Monday week start, hour start."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def day(ts: str | Column = "sale_ts") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_c(ts))


def month_start(x: str | Column = "sale_ts") -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(x)), "month")


def week_start(x: str | Column = "sale_ts") -> Column:
    """The Monday on or before the date of ``x``."""
    return F.trunc(F.to_date(_c(x)), "week")


def hour_start(ts: str | Column = "sale_ts") -> Column:
    """The wall-clock timestamp truncated to its hour, staying without time zone."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def on_day(ts: str | Column, as_of) -> Column:
    """``ts`` falls on the calendar day ``as_of``: a half-open range that reaches the scan."""
    start = F.to_timestamp_ntz(F.lit(str(as_of)))
    return (_c(ts) >= start) & (_c(ts) < start + F.expr("INTERVAL 1 DAY"))
