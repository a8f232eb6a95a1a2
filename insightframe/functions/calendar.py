"""Date and time column expressions: strict parsing, calendar labels and interval arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
TIME_SHAPE = r"^\d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, min_year: int | None = None) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE; anything else (or a year below ``min_year``) is NULL."""
    c = _col(c)
    parsed = F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))
    if min_year is not None:
        parsed = F.when(F.year(parsed) >= min_year, parsed)
    return parsed


def parse_timestamp(date_text, time_text=None, min_year: int | None = None) -> Column:
    """Strict ``yyyy-MM-dd`` [+ ``HH:mm:ss``] text to TIMESTAMP_NTZ, with no time zone involved.

    A NULL time counts as midnight; a malformed date or time gives NULL.
    """
    day = parse_date(date_text, min_year)
    if time_text is None:
        return day.cast("timestamp_ntz")
    t = _col(time_text)
    full = F.concat_ws(" ", day.cast("string"), F.coalesce(t, F.lit("00:00:00")))
    return F.when(day.isNotNull() & (t.isNull() | t.rlike(TIME_SHAPE)),
                  full.try_cast("timestamp_ntz"))


def time_is_valid(time_text) -> Column:
    """True for a NULL time or a well-formed ``HH:mm:ss`` clock time."""
    t = _col(time_text)
    return t.isNull() | (t.rlike(TIME_SHAPE) &
                         F.concat(F.lit("2000-01-01 "), t).try_cast("timestamp_ntz").isNotNull())


def weekday_name(c) -> Column:
    """English day name ('Monday')."""
    return F.date_format(_col(c), "EEEE")


def weekday_number(c) -> Column:
    """Day of week from 1 for Monday to 7 for Sunday."""
    return F.weekday(_col(c)) + 1


def month_name(c) -> Column:
    """English month name ('January'), unpadded."""
    return F.date_format(_col(c), "MMMM")


def month_name_of_number(m) -> Column:
    return F.date_format(F.make_date(F.lit(2000), _col(m), F.lit(1)), "MMMM")


def two_digit_month(c) -> Column:
    return F.date_format(_col(c), "MM")


def year_month(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def add_days(date_col, days) -> Column:
    """Date plus a per-row number of days (NULL days give NULL)."""
    return F.date_add(_col(date_col), _col(days).cast("int"))


def _micros_between(s: Column, e: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", s, e)


def days_between(start, end) -> Column:
    """Elapsed whole days from ``start`` to ``end``, floored (not midnights crossed)."""
    s, e = _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz")
    return F.floor(_micros_between(s, e) / F.lit(86_400_000_000)).cast("bigint")


def midpoint(start, end) -> Column:
    """``start + (end - start) / 2`` to the microsecond; NULL unless both ends exist."""
    s, e = _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz")
    half = F.floor(_micros_between(s, e) / 2)
    return F.timestamp_add("MICROSECOND", half, s)


def age_day_part(start, end) -> Column:
    """The day field of the calendar interval from ``start`` to ``end`` (end >= start).

    Whole months are dropped, as in a SQL ``age()`` interval read for its days: the day of
    month difference, one less when the end's time of day is earlier, and, when that is
    negative, plus the number of days in the start's month. 2021-01-20 to 2021-03-05 is 16.
    """
    s, e = _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz")

    def time_of_day(ts: Column) -> Column:
        return _micros_between(ts.cast("date").cast("timestamp_ntz"), ts)

    d = F.dayofmonth(e) - F.dayofmonth(s) - \
        F.when(time_of_day(e) < time_of_day(s), 1).otherwise(0)
    return F.when(d < 0, d + F.dayofmonth(F.last_day(s))).otherwise(d)
