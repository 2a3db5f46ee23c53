"""Clock-number helpers.

Flight files store local clock times as integers in ``hhmm`` form: 834 is 08:34
and 2400 is the midnight that ends the day. Every helper here is a native
column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.calendar import safe_date


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(hhmm) -> Column:
    """Hour part of an ``hhmm`` clock: floor(hhmm / 100), so 2400 gives 24."""
    return F.floor(_col(hhmm) / F.lit(100)).cast("int")


def clock_minute(hhmm) -> Column:
    """Minute part of an ``hhmm`` clock (0-99 for malformed input)."""
    c = _col(hhmm)
    return (c - F.floor(c / F.lit(100)) * 100).cast("int")


def clock_minutes_of_day(hhmm) -> Column:
    """Minutes since midnight: hours * 60 + minutes (2400 gives 1440)."""
    return (clock_hour(hhmm) * 60 + clock_minute(hhmm)).cast("int")


def is_valid_clock(hhmm) -> Column:
    """True for 0000-2359 with minutes 0-59, and for exactly 2400."""
    c = _col(hhmm)
    return c.between(0, 2400) & (clock_minute(c) <= 59)


def pad_clock(hhmm) -> Column:
    """Clock number as text left-padded with zeros to four characters.

    1 gives '0001', 834 gives '0834'; longer text is kept whole rather than
    cut the way a plain ``lpad`` would.
    """
    text = _col(hhmm).cast("string")
    return F.when(F.length(text) >= 4, text).otherwise(F.lpad(text, 4, "0"))


def wall_clock_at(year, month, day, hhmm) -> Column:
    """Timestamp (without zone) of a date plus an ``hhmm`` clock.

    2400 is the next day's midnight. An impossible date, a NULL part, minutes
    above 59 or a clock above 2400 give NULL instead of an error.
    """
    base = safe_date(year, month, day).cast("timestamp_ntz")
    return F.when(
        is_valid_clock(hhmm), F.timestamp_add("MINUTE", clock_minutes_of_day(hhmm), base)
    )


def wall_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock timestamp.

    Built from the date and clock fields, so no session time zone (and no
    daylight-saving gap or overlap in it) can shift the value.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier), by wall clock."""
    return wall_seconds(end) - wall_seconds(start)
