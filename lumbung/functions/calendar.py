"""Local business days and calendar attributes.

Source timestamps are ``timestamp_ntz`` values holding UTC. The business day is
the date in a fixed local offset (UTC+7, no daylight saving). All arithmetic
here is on NTZ values and literals, so results never depend on the Spark
session time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal, so comparisons push down to Parquet as is."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


@dataclass(frozen=True)
class LocalCalendar:
    """Maps UTC timestamps to local business days at a fixed offset in hours."""

    offset_hours: int = 7

    def local_date(self, utc_ts: Column) -> Column:
        return F.to_date(utc_ts + F.make_dt_interval(F.lit(0), F.lit(self.offset_hours)))

    def utc_bounds(self, first, last) -> tuple[dt.datetime, dt.datetime]:
        """UTC [lo, hi) covering local days first..last inclusive."""
        first, last = as_date(first), as_date(last)
        shift = dt.timedelta(hours=self.offset_hours)
        lo = dt.datetime.combine(first, dt.time()) - shift
        hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time()) - shift
        return lo, hi

    def created_between(self, utc_ts: Column, first, last) -> Column:
        """True for timestamps whose local date lies in [first, last].

        The bounds are converted, not the column, so the predicate reaches the
        Parquet scan as a plain range on the stored value. NULL never qualifies.
        """
        lo, hi = self.utc_bounds(first, last)
        return (utc_ts >= ntz_literal(lo)) & (utc_ts < ntz_literal(hi))


    def created_on_previous_day(self, utc_ts: Column, run_date) -> Column:
        """True for timestamps on the local day before ``run_date`` (the daily window)."""
        day = as_date(run_date) - dt.timedelta(days=1)
        return self.created_between(utc_ts, day, day)

    def local_timestamp(self, utc_ts: Column) -> Column:
        """The local wall-clock time of a UTC timestamp, still zone-free."""
        return utc_ts + F.make_dt_interval(F.lit(0), F.lit(self.offset_hours))


JAKARTA = LocalCalendar(7)


def timestamp_text(ts: Column, with_time: bool = True) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (or 'yyyy-MM-dd') text of a zone-free timestamp.

    Cutting the cast text avoids ``date_format``, which passes through the
    session time zone.
    """
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19 if with_time else 10)


def utc_date(ts: Column) -> Column:
    """The calendar date of a UTC timestamp, unshifted."""
    return F.to_date(ts)


def date_key(d: Column) -> Column:
    """Integer key yyyymmdd of a date, e.g. 20240201; NULL stays NULL."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(d: Column) -> Column:
    """Full English day name, independent of locale and session zone."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, F.dayofweek(d))


def week_in_month(d: Column) -> Column:
    """ISO week of d minus the ISO week of the month's first day, plus one.

    This is the warehouse's historical definition; it turns negative when the
    ISO year rolls over inside a month (2024-12-30 gives -46).
    """
    return (F.weekofyear(d) - F.weekofyear(F.trunc(d, "MM")) + 1).cast("int")


def week_in_month_corrected(d: Column) -> Column:
    """Week of the month counted from the month's first day, always 1 to 6."""
    first_weekday = F.weekday(F.trunc(d, "MM"))  # Monday = 0
    return (F.floor((F.dayofmonth(d) - 1 + first_weekday) / 7) + 1).cast("int")


def calendar_columns(d: Column, corrected_week: bool = False) -> list[Column]:
    """The nine date-dimension columns for a date column."""
    wim = week_in_month_corrected(d) if corrected_week else week_in_month(d)
    return [
        date_key(d).alias("id"),
        d.alias("date"),
        weekday_name(d).alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        wim.alias("week_in_month"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
    ]
