"""Nearest-in-time matching of events to observations with the same key.

Spark has no as-of join, and pairing every flight with every report of its
station is quadratic in the reports per station. This operator instead sorts
events and observations together and carries the latest (and, in reverse, the
earliest) observation forward with running ``last(..., ignorenulls)`` windows,
so each event costs O(log n) and no pair is ever materialised.

Scale: the windows are partitioned by (key, time bucket), not by key alone, so
a hub station is spread over many tasks instead of landing in one. An event
whose bucket holds no earlier or later observation takes the nearest one from
the neighbouring buckets through a small carry table (one row per key and
bucket), computed with a window over bucket summaries. Events without a key or
time never enter the sort; they are added back unmatched.

Tie rules: the least absolute gap wins; on equal gaps the earlier observation
wins; observations sharing a key and time are first reduced to the one with
the smallest payload tuple, NULLs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import seconds_between, wall_seconds

# Default width of a time bucket in seconds (one hour).
DEFAULT_BUCKET_SECONDS = 3600

def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(wall_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def _brackets(
    events: DataFrame,
    observations: DataFrame,
    event_key: str,
    event_time: str,
    obs_key: str,
    obs_time: str,
    payload: Sequence[str],
    bucket_seconds: int,
) -> DataFrame:
    """Timed events with the latest observation at or before and the earliest at or after.

    Columns: ``_f`` (the event row as a struct), ``_t`` (its time), ``_prev`` and
    ``_next`` (structs of the observation time ``t`` and payload ``w``, or NULL).
    """
    event_cols = events.columns
    obs_struct = F.struct(F.col("_t").alias("t"), F.col("_w").alias("w"))

    # One observation per (key, time): the smallest payload tuple, NULLs first.
    obs = (
        observations.where(F.col(obs_key).isNotNull() & F.col(obs_time).isNotNull())
        .groupBy(F.col(obs_key).alias("_k"), F.col(obs_time).alias("_t"))
        .agg(F.min(F.struct(*[F.col(c) for c in payload])).alias("_w"))
        .withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
    )

    timed = F.col(event_key).isNotNull() & F.col(event_time).isNotNull()
    ev = events.where(timed).select(
        F.col(event_key).alias("_k"),
        F.col(event_time).alias("_t"),
        _bucket(F.col(event_time), bucket_seconds).alias("_b"),
        F.struct(*[F.col(c) for c in event_cols]).alias("_f"),
    )

    # Running nearest-earlier and nearest-later observation inside each bucket.
    both = ev.withColumn("_side", F.lit(1)).unionByName(
        obs.withColumn("_side", F.lit(0)), allowMissingColumns=True
    )
    seen = F.when(F.col("_side") == 0, obs_struct)
    frame = (Window.unboundedPreceding, Window.currentRow)
    upward = Window.partitionBy("_k", "_b").orderBy("_t", "_side").rowsBetween(*frame)
    downward = Window.partitionBy("_k", "_b").orderBy(F.desc("_t"), "_side").rowsBetween(*frame)
    in_bucket = both.select(
        "_k", "_b", "_t", "_f", "_side",
        F.last(seen, ignorenulls=True).over(upward).alias("_prev_in"),
        F.last(seen, ignorenulls=True).over(downward).alias("_next_in"),
    ).where(F.col("_side") == 1)

    # Nearest observation in earlier / later buckets, one row per event bucket.
    summary = obs.groupBy("_k", "_b").agg(
        F.max(obs_struct).alias("_last"), F.min(obs_struct).alias("_first")
    )
    # Derived from the windowed rows, which are already clustered by (key, bucket).
    event_buckets = in_bucket.select("_k", "_b").distinct()
    lanes = event_buckets.withColumn("_s", F.lit(0)).unionByName(
        summary.withColumn("_s", F.lit(1)), allowMissingColumns=True
    )
    before = Window.partitionBy("_k").orderBy("_b", "_s").rowsBetween(*frame)
    after = Window.partitionBy("_k").orderBy(F.desc("_b"), "_s").rowsBetween(*frame)
    carry = lanes.select(
        "_k", "_b", "_s",
        F.last("_last", ignorenulls=True).over(before).alias("_prev_out"),
        F.last("_first", ignorenulls=True).over(after).alias("_next_out"),
    ).where(F.col("_s") == 0).drop("_s")

    return in_bucket.join(carry, ["_k", "_b"], "left").select(
        "_f", "_t",
        F.coalesce(F.col("_prev_in"), F.col("_prev_out")).alias("_prev"),
        F.coalesce(F.col("_next_in"), F.col("_next_out")).alias("_next"),
    )


def nearest_observation(
    events: DataFrame,
    observations: DataFrame,
    event_key: str,
    event_time: str,
    obs_key: str,
    obs_time: str,
    payload: Sequence[str],
    matched_time: str = "periodw",
    gap: str = "time_diff",
    how: str = "left",
    tolerance_seconds: int | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach to every event the observation with the same key nearest in time.

    Returns the event columns followed by ``matched_time`` (the observation's
    time), ``gap`` (absolute difference in whole seconds) and the ``payload``
    columns of the chosen observation. ``how='left'`` keeps unmatched events
    with NULLs (one output row per event row); ``how='inner'`` drops them. With
    ``tolerance_seconds``, a nearest observation further away than that counts
    as no match.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    event_cols = events.columns
    timed = F.col(event_key).isNotNull() & F.col(event_time).isNotNull()
    joined = _brackets(
        events, observations, event_key, event_time, obs_key, obs_time, payload, bucket_seconds
    )
    prev = F.col("_prev")
    nxt = F.col("_next")
    back = seconds_between(prev["t"], F.col("_t"))
    ahead = seconds_between(F.col("_t"), nxt["t"])
    chosen = (
        F.when(prev.isNull(), nxt)
        .when(nxt.isNull(), prev)
        .when(back <= ahead, prev)
        .otherwise(nxt)
    )
    picked = joined.select("_f", chosen.alias("_m"), "_t").withColumn(
        "_gap", F.abs(seconds_between(F.col("_t"), F.col("_m.t")))
    )
    if tolerance_seconds is not None:
        picked = picked.withColumn(
            "_m", F.when(F.col("_gap") <= tolerance_seconds, F.col("_m"))
        ).withColumn("_gap", F.when(F.col("_m").isNotNull(), F.col("_gap")))
    if how == "inner":
        picked = picked.where(F.col("_m").isNotNull())

    out_cols = [
        *[F.col(f"_f.{c}").alias(c) for c in event_cols],
        F.col("_m.t").alias(matched_time),
        F.col("_gap").cast("long").alias(gap),
        *[F.col(f"_m.w.{c}").alias(c) for c in payload],
    ]
    matched = picked.select(*out_cols)
    if how == "inner":
        return matched

    schema = {f.name: f.dataType for f in matched.schema.fields}
    untimed = events.where(~timed)
    unmatched = untimed.select(
        *[F.col(c) for c in event_cols],
        F.lit(None).cast(schema[matched_time]).alias(matched_time),
        F.lit(None).cast("long").alias(gap),
        *[F.lit(None).cast(schema[c]).alias(c) for c in payload],
    )
    return matched.unionByName(unmatched)
