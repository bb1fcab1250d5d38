"""UTC date and interval helpers, computed from epoch time so they don't depend on the session time zone."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(length: timedelta) -> int:
    """Convert a duration to whole microseconds, the unit of Spark timestamps."""
    return length // timedelta(microseconds=1)


def parse_duration(text: str) -> timedelta:
    """Parse a positive whole number of seconds, minutes, hours or days, such as '30s', '60m', '8h' or '3d'."""
    units = {"s": timedelta(seconds=1), "m": MINUTE, "h": HOUR, "d": DAY}
    if not re.fullmatch(r"0*[1-9][0-9]*[smhd]", text):
        raise ValueError(
            f"unknown duration {text!r}; use a positive count of s, m, h or d"
        )
    return int(text[:-1]) * units[text[-1]]


def interval_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the epoch-aligned interval of `length` containing `timestamp`; negative before the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    interval_micros = F.lit(micros(length))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, interval_micros), interval_micros
    )


def interval_start(timestamp: Column | str, length: timedelta) -> Column:
    """Floor `timestamp` to the start of its interval of `length`."""
    return F.timestamp_micros(interval_index(timestamp, length) * micros(length))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * micros(DAY))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, e.g. '2024-09-13 09:05:00+00:00'."""
    second_of_day = F.pmod(
        interval_index(timestamp, timedelta(seconds=1)), F.lit(86_400)
    )
    time_parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.format_string(
        "%s %02d:%02d:%02d+00:00", to_utc_date(timestamp).cast("string"), *time_parts
    )


def in_trailing_period(day: Column, period: str, end: Column) -> Column:
    """Check whether `day` is in the calendar `period` ending on `end`, e.g. '5d', '6mo', '1y', 'ytd' or 'max'."""
    if period == "max":
        return day <= end
    if period == "ytd":
        return day.between(F.trunc(end, "year"), end)
    match = re.fullmatch(r"([0-9]+)(d|mo|y)", period)
    if not match:
        raise ValueError(
            f"unknown period {period!r}; use a count of d, mo or y, or ytd or max"
        )
    count, unit = int(match[1]), match[2]
    exclusive_start = (
        F.date_sub(end, count)
        if unit == "d"
        else F.add_months(end, -count * (12 if unit == "y" else 1))
    )
    return (day > exclusive_start) & (day <= end)
