"""Parsing of raw weather report text.

Weather downloads keep every measurement as text with ``M`` for missing and
``T`` for a trace of rain, and the report time as ``yyyy-MM-dd HH:mm`` UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time layout of the weather downloads.
VALID_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"

# Numeric measurement columns of a weather report.
NUMERIC_FIELDS = ["tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "alti", "vsby", "gust", "skyl1"]

# The four measurements attached to flights.
MATCH_FIELDS = ["tmpf", "dwpf", "relh", "sknt"]

MISSING = "M"

# A plain decimal number; a cast alone would also take '1f', '2d' and 'Infinity'.
NUMBER_PATTERN = r"^\s*[-+]?(\d+\.?\d*|\.\d+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def observation_time(valid) -> Column:
    """Report time as a wall-clock timestamp; NULL unless it reads as yyyy-MM-dd HH:mm."""
    c = _col(valid)
    return F.when(c.rlike(VALID_PATTERN), c.try_cast("timestamp_ntz"))


def measurement(text) -> Column:
    """Numeric text as double; 'M', 'T', other text and NULL give NULL."""
    return F.when(_col(text).rlike(NUMBER_PATTERN), _col(text).try_cast("double"))


def code_text(text) -> Column:
    """Sky-cover and weather codes trimmed of outer blanks, with 'M' as NULL."""
    t = F.trim(_col(text))
    return F.when(t != F.lit(MISSING), t)
