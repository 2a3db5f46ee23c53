"""Join helpers for lookups against dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(df: DataFrame) -> DataFrame:
    """Mark a dimension table for broadcast.

    Use only for tables whose size is bounded by their domain rather than by
    the data volume: airports, weather stations, states. Everything else is
    left to adaptive execution, which broadcasts a side only after measuring
    it below ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise
    keeps a sort-merge join.
    """
    return F.broadcast(df)
