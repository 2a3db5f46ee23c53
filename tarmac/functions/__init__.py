"""Column expressions: clock numbers, calendar, delay measures, weather text."""

from tarmac.functions.calendar import (
    WEEKDAY_LABELS,
    date_from_day_index,
    easter_sunday,
    holiday_distance,
    holidays_of_year,
    leap_day_index,
    safe_date,
    weekday_label,
    weekday_number,
)
from tarmac.functions.clock import (
    clock_hour,
    clock_minute,
    clock_minutes_of_day,
    is_valid_clock,
    pad_clock,
    seconds_between,
    wall_clock_at,
)
from tarmac.functions.delay import clamp_delay, is_delayed, round_half_up, severity_band
from tarmac.functions.weather import code_text, measurement, observation_time

__all__ = [
    "WEEKDAY_LABELS",
    "clamp_delay",
    "clock_hour",
    "clock_minute",
    "clock_minutes_of_day",
    "code_text",
    "date_from_day_index",
    "easter_sunday",
    "holiday_distance",
    "holidays_of_year",
    "is_delayed",
    "is_valid_clock",
    "leap_day_index",
    "measurement",
    "observation_time",
    "pad_clock",
    "round_half_up",
    "safe_date",
    "seconds_between",
    "severity_band",
    "wall_clock_at",
    "weekday_label",
    "weekday_number",
]
