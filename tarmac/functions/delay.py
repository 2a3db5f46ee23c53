"""Delay measures used by the reports and the feature table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive) of the heatmap's severity bands 0-3; above the last is band 4.
SEVERITY_BOUNDS = [0.0, 15.0, 30.0, 45.0]

# A departure at least this many minutes late counts as delayed.
DELAY_THRESHOLD = 15.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_delay(delay) -> Column:
    """Early departures (negative delay) count as zero; NULL stays NULL."""
    c = _col(delay)
    return F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def is_delayed(delay, threshold: float = DELAY_THRESHOLD) -> Column:
    """1.0 when the delay is at least ``threshold`` minutes, 0.0 when less, NULL for NULL."""
    return (_col(delay) >= F.lit(threshold)).cast("double")


def severity_band(mean_delay) -> Column:
    """Five right-closed bands: <=0 is 0, <=15 is 1, <=30 is 2, <=45 is 3, else 4."""
    c = _col(mean_delay)
    expr = F.when(c.isNull(), F.lit(None))
    for band, bound in enumerate(SEVERITY_BOUNDS):
        expr = expr.when(c <= bound, F.lit(band))
    return expr.otherwise(F.lit(len(SEVERITY_BOUNDS))).cast("int")


def round_half_up(x, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(_col(x), digits)
