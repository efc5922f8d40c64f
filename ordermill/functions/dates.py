"""Date expressions: day-first text dates, packed integer dates and times,
month keys and the Russian day label used by the daily report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import trimmed

# day.month.year with a one- or two-digit day and month and a four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"

# Nominative Russian month names, January to December.
RUSSIAN_MONTHS = [
    "январь", "февраль", "март", "апрель", "май", "июнь",
    "июль", "август", "сентябрь", "октябрь", "ноябрь", "декабрь",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(text: Column | str) -> Column:
    """``d.M.yyyy`` text to a date; NULL unless it is a real calendar date."""
    t = trimmed(text)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "d.M.yyyy"))


def packed_timestamp(date_value: Column | str, time_value: Column | str) -> Column:
    """Local timestamp from ``yyyymmdd`` and ``hhmm`` integers.

    The time has no leading zeros (``5`` is 00:05): hour is ``value div 100``
    and minute ``value mod 100``. NULL when either part is NULL, the date is
    not real, the hour is outside 0-23 or the minute outside 0-59.
    """
    d = _col(date_value)
    t = _col(time_value)
    hour = F.floor(t / 100)
    minute = t % 100
    valid_time = (t >= 0) & (hour <= 23) & (minute <= 59)
    valid_date = (d >= 10000101) & (d <= 99991231)
    ts = F.try_make_timestamp_ntz(
        F.floor(d / 10000).cast("int"),
        (F.floor(d / 100) % 100).cast("int"),
        (d % 100).cast("int"),
        hour.cast("int"),
        minute.cast("int"),
        F.lit(0),
    )
    return F.when(valid_time & valid_date, ts)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def yyyymm(d: Column | str) -> Column:
    """Month key as ``yyyyMM`` text."""
    return F.date_format(_col(d), "yyyyMM")


def russian_day_label(d: Column | str) -> Column:
    """``<day>, <month name>, <year> год``, e.g. ``5, март, 2016 год``."""
    c = _col(d)
    names = F.array(*[F.lit(n) for n in RUSSIAN_MONTHS])
    return F.concat(
        F.dayofmonth(c).cast("string"), F.lit(", "),
        F.element_at(names, F.month(c)), F.lit(", "),
        F.year(c).cast("string"), F.lit(" год"),
    )
