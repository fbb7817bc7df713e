"""Date and time expressions. All of them assume the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero; negative when ``end`` is earlier."""
    return F.timestamp_diff("MINUTE", start, end).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end).cast("long")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("long")


def day_of_week(ts: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(ts).cast("long")


def week_start(day: Column) -> Column:
    """The Sunday on or before the date (of a timestamp: its UTC date)."""
    return F.date_sub(day.cast("date"), F.dayofweek(day) - 1)


def parse_us_date(text: Column) -> Column:
    """Month/day/year text, zero padding optional, to a date; anything else gives NULL."""
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, "M/d/yyyy"))


def parse_clock_time(text: Column) -> Column:
    """``H:MM``, ``HH:MM`` or ``HH:MM:SS`` to zero-padded ``HH:MM:SS``.

    ``24:00`` and ``24:00:00`` mean midnight and become ``00:00:00`` (the date is not moved).
    Other text, and out-of-range hours or minutes, become NULL.
    """
    short = text.rlike(r"^[0-9]{1,2}:[0-9]{2}\z")
    full = text.rlike(r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z")
    return (
        F.when(text.isin("24:00", "24:00:00"), F.lit("00:00:00"))
        .when(short, F.date_format(F.try_to_timestamp(text, F.lit("H:mm")), "HH:mm:ss"))
        .when(full, F.date_format(F.try_to_timestamp(text, F.lit("H:mm:ss")), "HH:mm:ss"))
    )


def iso_utc_text(ts: Column) -> Column:
    """Timestamp as ISO-8601 UTC text with six fraction digits, e.g. 2024-09-01T10:00:00.000000Z."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 time text, with or without a trailing Z, read as UTC; NULL when unparseable."""
    return F.try_to_timestamp(F.regexp_replace(text, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
