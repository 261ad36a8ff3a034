"""Date expressions for the warehouse: week buckets, day-text checks and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def event_date(ts: Column | str) -> Column:
    """Calendar date of a zoneless timestamp."""
    return F.to_date(ts)


def week_start(ts: Column | str) -> Column:
    """Monday on or before the date of ``ts`` (null stays null)."""
    return F.trunc(F.to_date(ts), "week")


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of a zoneless timestamp."""
    return F.date_format(ts, "yyyy-MM")


def seconds_between(earliest: Column, latest: Column) -> Column:
    """Whole seconds from ``earliest`` to ``latest`` for zoneless timestamps."""
    return F.timestamp_diff("SECOND", earliest, latest)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp, in no time zone: no hour is skipped or repeated."""
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def epoch_seconds_to_utc_text(seconds: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC of epoch seconds, any fraction dropped.

    Built on a zoneless epoch so that the session time zone plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    whole = F.floor(F.col(seconds) if isinstance(seconds, str) else seconds)
    return F.timestamp_add("SECOND", whole, epoch).cast("string")


def day_text_status(text: Column | str) -> Column:
    """Classify ``yyyy-MM-dd`` text: ok, or the first failing check.

    Checks run in order: shape (exactly four, two and two ASCII digits joined by hyphens,
    nothing around them; null fails), then month 01-12, then day 01 to the month's length
    with Gregorian leap years. Plain arithmetic, so every year 0000-9999 is accepted.
    """
    c = F.col(text) if isinstance(text, str) else text
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 6, 2).try_cast("int")
    day = F.substring(c, 9, 2).try_cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_len = (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(month.isin(4, 6, 9, 11), 30)
        .when(leap, 29)
        .otherwise(28)
    )
    return (
        F.when(c.isNull() | ~c.rlike(DAY_TEXT_PATTERN), "bad_format")
        .when((month < 1) | (month > 12), "bad_month")
        .when((day < 1) | (day > month_len), "bad_day")
        .otherwise("ok")
    )


def day_path(day: Column | str) -> Column:
    """``yyyy/MM/dd`` folder path of a date (or of ``yyyy-MM-dd`` text)."""
    d = F.col(day) if isinstance(day, str) else day
    return F.date_format(d.cast("date"), "yyyy/MM/dd")


def check_day_text(day: str) -> dt.date:
    """Driver-side check of one day parameter with the same rules; returns the date."""
    import re

    if day is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"bad_format: {day!r} is not yyyy-MM-dd")
    year, month, dom = int(day[:4]), int(day[5:7]), int(day[8:10])
    if not 1 <= month <= 12:
        raise ValueError(f"bad_month: {day!r}")
    leap = (year % 4 == 0 and year % 100 != 0) or year % 400 == 0
    lengths = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    if not 1 <= dom <= lengths[month - 1]:
        raise ValueError(f"bad_day: {day!r}")
    if year == 0:
        raise ValueError(f"bad_day: year 0000 has no calendar date in Python: {day!r}")
    return dt.date(year, month, dom)


def is_day_text(day: str) -> bool:
    """Whether ``check_day_text`` accepts the text."""
    try:
        check_day_text(day)
    except ValueError:
        return False
    return True


def day_list(start: str, n_days: int) -> list[str]:
    """The ``n_days`` calendar days from ``start`` as ``yyyy-MM-dd`` text (driver side)."""
    if n_days is None or n_days < 0:
        raise ValueError(f"number of days must be 0 or more, got {n_days!r}")
    first = check_day_text(start)
    return [(first + dt.timedelta(days=i)).isoformat() for i in range(n_days)]


def calendar(spark: SparkSession, start: str, n_days: int, name: str = "day") -> DataFrame:
    """A distributed calendar table of ``n_days`` consecutive dates from ``start``."""
    check_day_text(start)
    if n_days < 0:
        raise ValueError(f"number of days must be 0 or more, got {n_days}")
    return spark.range(n_days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias(name)
    )
