"""What a delay costs travellers and airlines later the same day: broken connections and saved rotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_minutes_of_day, is_valid_clock
from tarmac.operators.within import observations_within
from tarmac.plans.rotations import distinct_records
from tarmac.sources import tables

# Scheduled minutes between two flights that count as a connection.
SHORTEST_CONNECTION = 30
LONGEST_CONNECTION = 180


def _scheduled(flights: DataFrame) -> DataFrame:
    """Distinct flights with their scheduled ``departs`` and ``arrives``.

    A flight arrives at its scheduled clock on the day that fits its scheduled duration best; of two
    equally good days the earlier counts.
    """
    day = F.col("FlightDate").try_cast("date").cast("timestamp_ntz")
    departs = F.when(is_valid_clock("CRSDepTime"), F.timestamp_add("MINUTE", clock_minutes_of_day("CRSDepTime"), day))
    expected = clock_minutes_of_day("CRSDepTime") + F.col("CRSElapsedTime")
    off = F.pmod(clock_minutes_of_day("CRSArrTime") - expected + 720, F.lit(1440.0)) - 720
    minutes = F.round(F.col("CRSElapsedTime") + off).cast("int")
    arrives = F.when(is_valid_clock("CRSArrTime"), F.timestamp_add("MINUTE", minutes, F.col("departs")))
    return distinct_records(flights).withColumn("departs", departs).withColumn("arrives", arrives)


def missed_connections(flights: DataFrame, shortest: int = SHORTEST_CONNECTION, longest: int = LONGEST_CONNECTION) -> DataFrame:
    """Connections and missed ones for every airport and day of the onward flight.

    A connection joins two flights of one carrier that don't go straight back, ``shortest`` to ``longest``
    minutes apart by schedule. It is missed when either flight is cancelled, the first is diverted, or
    delays leave less than ``shortest`` minutes. ``judged`` leaves out those whose delays are unknown.
    """
    planned = _scheduled(flights)
    inbound = planned.select(
        "Reporting_Airline", F.col("Dest").alias("airport"), "Origin", "arrives", "ArrDelay",
        ((F.col("Cancelled") == 1) | (F.col("Diverted") == 1)).alias("lost"))
    onward = planned.select("Reporting_Airline", F.col("Origin").alias("airport"), "Dest", "departs", "DepDelay", "Cancelled", "FlightDate")
    pairs = observations_within(
        inbound, onward, ["Reporting_Airline", "airport"], "arrives", "departs", -60 * shortest, 60 * longest
    ).where("seen.Dest <> Origin")
    left = F.timestamp_diff("MINUTE", F.col("arrives"), F.col("seen.departs")) - F.col("ArrDelay") + F.col("seen.DepDelay")
    missed = F.when(F.col("lost") | (F.col("seen.Cancelled") == 1), True).otherwise(left < shortest)
    judged = pairs.select("airport", F.col("seen.FlightDate").try_cast("date").alias("FlightDate"), missed.alias("missed"))
    return judged.groupBy("airport", "FlightDate").agg(
        F.count("*").alias("connections"), F.count("missed").alias("judged"), F.count_if("missed").alias("missed"),
        F.avg(F.col("missed").cast("int")).alias("missed_share"),
    )


def cancellation_effect(flights: DataFrame) -> DataFrame:
    """How late an aircraft's later flights leave after a late inbound leg, by whether the next one was flown.

    One row for every 15 minutes of inbound delay; ``minutes_saved`` is how much earlier the later flights
    left where the flight after the inbound leg had been cancelled. An aircraft's day fits in one row.
    """
    leg = F.struct("CRSDepTime", "Origin", "Dest", "ArrDelay", "DepDelay", "Cancelled")
    days = distinct_records(flights.where("Tail_Number is not null and CRSDepTime is not null"))
    days = days.groupBy("Tail_Number", "FlightDate").agg(F.collect_list(leg).alias("legs"))
    each = days.select("legs", F.explode("legs").alias("flight"))
    earlier = F.filter("legs", lambda x: x["CRSDepTime"] < F.col("flight.CRSDepTime"))
    last = F.array_max(F.transform("earlier", lambda x: x["CRSDepTime"]))
    inbound = F.filter("earlier", lambda x: (x["CRSDepTime"] == F.col("last")) & (x["Dest"] == F.col("flight.Origin")))
    cases = each.withColumn("earlier", earlier).withColumn("last", last).select(
        F.array_max(F.transform(inbound, lambda x: x["ArrDelay"])).alias("delay"), F.col("flight.Cancelled").alias("cancelled"),
        F.filter("legs", lambda x: x["CRSDepTime"] > F.col("flight.CRSDepTime")).alias("later"),
    ).where("delay is not null and size(later) > 0")
    known = F.filter("later", lambda x: (x["Cancelled"] == 0) & x["DepDelay"].isNotNull())
    counted = cases.select(
        (15 * F.floor(F.greatest("delay", F.lit(0.0)) / 15)).cast("int").alias("inbound_from"), "cancelled",
        F.size("later").alias("flights"), F.size(F.filter("later", lambda x: x["Cancelled"] == 1)).alias("lost"),
        F.size(known).alias("departed"),
        F.aggregate(known, F.lit(0.0), lambda total, x: total + F.greatest(x["DepDelay"], F.lit(0.0))).alias("minutes"),
    )

    def share(part: str, whole: str, cancelled: int):
        of = lambda name: F.sum(F.when(F.col("cancelled") == cancelled, F.col(name)))
        return F.try_divide(of(part), of(whole))

    return counted.groupBy("inbound_from").agg(
        F.count_if(F.col("cancelled") == 0).alias("flown"), F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        share("minutes", "departed", 0).alias("delay_after_flown"), share("minutes", "departed", 1).alias("delay_after_cancelled"),
        share("lost", "flights", 0).alias("lost_after_flown"), share("lost", "flights", 1).alias("lost_after_cancelled"),
    ).withColumn("minutes_saved", F.col("delay_after_flown") - F.col("delay_after_cancelled"))


# Jobs -------------------------------------------------------------------------------


def run_missed_connections(spark: SparkSession, root: str) -> DataFrame:
    return missed_connections(tables.flights(spark, root))


def run_cancellation_effect(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_effect(tables.flights(spark, root))


# Reference SQL (DuckDB) -------------------------------------------------------------

MISSED_CONNECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM flight_records),
t AS (
  SELECT *, TRY_CAST(FlightDate AS DATE) AS day,
    CASE WHEN CRSDepTime BETWEEN 0 AND 2400 AND CRSDepTime % 100 < 60 THEN CRSDepTime // 100 * 60 + CRSDepTime % 100 END AS dep,
    CASE WHEN CRSArrTime BETWEEN 0 AND 2400 AND CRSArrTime % 100 < 60 THEN CRSArrTime // 100 * 60 + CRSArrTime % 100 END AS arr
  FROM d
), f AS (
  SELECT *, epoch(day) / 60 + dep AS departs,
    (SELECT min_by(m, (abs(m - t.dep - t.CRSElapsedTime), m)) FROM (SELECT t.arr + 1440 * k AS m FROM range(-2, 4) r(k)))
      + epoch(day) / 60 AS arrives
  FROM t
), c AS (
  SELECT b.Origin AS airport, b.day AS FlightDate,
    CASE WHEN a.Cancelled = 1 OR a.Diverted = 1 OR b.Cancelled = 1 THEN true
         ELSE b.departs - a.arrives - a.ArrDelay + b.DepDelay < 30 END AS missed
  FROM f a JOIN f b ON a.Reporting_Airline = b.Reporting_Airline AND a.Dest = b.Origin AND b.Dest <> a.Origin
    AND b.departs - a.arrives BETWEEN 30 AND 180
  WHERE a.CRSElapsedTime IS NOT NULL AND a.departs IS NOT NULL
)
SELECT airport, FlightDate, count(*) AS connections, count(missed) AS judged,
       count(*) FILTER (missed) AS missed, avg(CAST(missed AS INTEGER)) AS missed_share
FROM c GROUP BY ALL
"""

CANCELLATION_EFFECT_SQL = """
WITH d AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM flight_records)
  WHERE Tail_Number IS NOT NULL AND CRSDepTime IS NOT NULL
), before AS (
  SELECT a.id, max(b.CRSDepTime) AS last FROM d a
  JOIN d b ON a.Tail_Number = b.Tail_Number AND a.FlightDate = b.FlightDate AND b.CRSDepTime < a.CRSDepTime GROUP BY a.id
), inbound AS (
  SELECT a.id, max(b.ArrDelay) AS delay FROM d a JOIN before USING (id)
  JOIN d b ON a.Tail_Number = b.Tail_Number AND a.FlightDate = b.FlightDate AND b.CRSDepTime = last AND b.Dest = a.Origin GROUP BY a.id
), pairs AS (
  SELECT a.id, CAST(15 * floor(greatest(delay, 0) / 15) AS INTEGER) AS inbound_from, a.Cancelled AS c, b.Cancelled AS lost,
    CASE WHEN b.Cancelled = 0 THEN greatest(b.DepDelay, 0 * b.DepDelay) END AS late
  FROM d a JOIN inbound USING (id)
  JOIN d b ON a.Tail_Number = b.Tail_Number AND a.FlightDate = b.FlightDate AND b.CRSDepTime > a.CRSDepTime
  WHERE delay IS NOT NULL
), r AS (
  SELECT inbound_from, count(DISTINCT id) FILTER (c = 0) AS flown, count(DISTINCT id) FILTER (c = 1) AS cancelled,
    avg(late) FILTER (c = 0) AS delay_after_flown, avg(late) FILTER (c = 1) AS delay_after_cancelled,
    avg(CAST(lost = 1 AS INTEGER)) FILTER (c = 0) AS lost_after_flown, avg(CAST(lost = 1 AS INTEGER)) FILTER (c = 1) AS lost_after_cancelled
  FROM pairs GROUP BY ALL
)
SELECT *, delay_after_flown - delay_after_cancelled AS minutes_saved FROM r
"""
