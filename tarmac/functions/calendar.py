"""Calendar expressions: public holidays, holiday distance, chart day index.

The holiday calendar is computed from rules inside the query rather than
looked up, so it works for any year and needs no join or broadcast table.
Holidays each year (no weekend shifts): 1 January, third Monday of January,
Easter Sunday, last Monday of May, 4 July, first Monday of September, second
Monday of October, 11 November, fourth Thursday of November, 25 December.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels used by the charts, Monday first.
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b))


def _mod(a: Column, b: int) -> Column:
    return F.pmod(a, F.lit(b))


def easter_sunday(year) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm)."""
    y = _col(year).cast("long")
    a = _mod(y, 19)
    b = _div(y, 100)
    c = _mod(y, 100)
    d = _div(b, 4)
    e = _mod(b, 4)
    f = _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = _mod(19 * a + b - d - g + 15, 30)
    i = _div(c, 4)
    k = _mod(c, 4)
    el = _mod(32 + 2 * e + 2 * i - h - k, 7)
    m = _div(a + 11 * h + 22 * el, 451)
    month = _div(h + el - 7 * m + 114, 31)
    day = _mod(h + el - 7 * m + 114, 31) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def holidays_of_year(year) -> list[Column]:
    """The ten holiday dates of ``year`` as date columns."""
    y = _col(year).cast("int")

    def on(month: int, day: int) -> Column:
        return F.make_date(y, F.lit(month), F.lit(day))

    return [
        on(1, 1),
        F.date_add(F.next_day(F.date_sub(on(1, 1), 1), "Mon"), 14),
        easter_sunday(y),
        F.next_day(on(5, 24), "Mon"),
        on(7, 4),
        F.next_day(on(8, 31), "Mon"),
        F.date_add(F.next_day(on(9, 30), "Mon"), 7),
        on(11, 11),
        F.date_add(F.next_day(on(10, 31), "Thu"), 21),
        on(12, 25),
    ]


def holiday_distance(date) -> Column:
    """Unsigned days from ``date`` to the nearest holiday of the same year, as double.

    Only the date's own year is searched, so 31 December is six days from
    Christmas rather than one day from the next New Year.
    """
    d = _col(date)
    gaps = [F.abs(F.datediff(d, h)) for h in holidays_of_year(F.year(d))]
    # array_min keeps the generated code small; a ten-way least() over these
    # expressions compiles to far slower code.
    return F.array_min(F.array(*gaps)).cast("double")


def safe_date(year, month, day) -> Column:
    """Date of the parts, NULL when the date does not exist (31 February).

    Built from ``make_date`` of the month's first day behind a range guard, so
    it is a cheap generated expression and never raises; an overflowing day
    (30 February becomes 2 March) is rejected by checking the month.
    """
    y, m, d = _col(year), _col(month), _col(day)
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    candidate = F.date_add(F.make_date(y, m, F.lit(1)), d - 1)
    return F.when(in_range & (F.month(candidate) == m), candidate)


def weekday_number(date) -> Column:
    """Day of week with 1 = Monday ... 7 = Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")


def weekday_label(n) -> Column:
    """'Mon' .. 'Sun' for 1 .. 7, NULL otherwise."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.get(labels, _col(n).cast("int") - 1)


def leap_day_index(date) -> Column:
    """Day of year on a fixed 366-day calendar: 1 March is always 61."""
    d = _col(date)
    return F.dayofyear(F.make_date(F.lit(2000), F.month(d), F.dayofmonth(d))).cast("int")


def date_from_day_index(year, index) -> Column:
    """Inverse of :func:`leap_day_index` within ``year``; NULL when no such date.

    Index 60 is 29 February, which exists only in leap years.
    """
    idx = _col(index).cast("int")
    in_2000 = F.date_add(F.make_date(F.lit(2000), F.lit(1), F.lit(1)), idx - 1)
    return F.when(
        idx.between(1, 366), safe_date(_col(year), F.month(in_2000), F.dayofmonth(in_2000))
    )
