"""All observations within a span of time around each event, found without pairing everything.

Time is cut into bins as wide as the span. An observation lies in one bin and an event looks into
the two or so that its span touches, so bins and keys can be joined by hash. A busy key spreads over
its bins, and no pair further apart than two bins is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import wall_seconds


def observations_within(
    events: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    event_time: str,
    observation_time: str,
    before: int,
    after: int,
) -> DataFrame:
    """Each event with each observation of the same ``keys`` from ``before`` to ``after`` seconds around it.

    Gives the columns of ``events`` and the observation as a struct ``seen``, one row for each pair; both
    ends of the span are included. A negative ``before`` starts the span after the event. Rows with
    a NULL key or time have no partner.
    """
    width = max(before + after, 1)
    at, seen_at = wall_seconds(event_time), wall_seconds(observation_time)
    bins = F.sequence(F.floor((at - before) / width), F.floor((at + after) / width))
    looking = events.where(F.col(event_time).isNotNull()).select("*", at.alias("_at"), F.explode(bins).alias("_bin"))
    given = observations.where(F.col(observation_time).isNotNull()).select(
        *(F.col(key) for key in keys), F.floor(seen_at / width).alias("_bin"), seen_at.alias("_seen_at"), F.struct("*").alias("seen"))
    near = F.col("_seen_at").between(F.col("_at") - before, F.col("_at") + after)
    return looking.join(given, [*keys, "_bin"]).where(near).select(*events.columns, "seen")
