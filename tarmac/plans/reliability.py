"""How reliably flights leave: carriers compared on each route, and bad days that carry on.

Delivered copies of a flight count once. Flights are reduced to one row per airport day or per
carrier and route before anything is joined or ranked, so hubs gather no raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.rotations import distinct_records
from tarmac.sources import tables

# Minutes from which a departure counts as late.
LATE_MINUTES = 15


def _true(condition: Column) -> Column:
    """The condition, with unknown as false."""
    return F.coalesce(condition, F.lit(False))


def disruption_aftermath(flights: DataFrame, days_after: int = 3) -> DataFrame:
    """Share of disrupted flights in the days after an airport day, by how disrupted that day was.

    A flight is disrupted when it is cancelled, diverted or 15 minutes late or more. ``band`` is the
    disrupted share of the earlier day in tenths, rounded down. Days without flights form no pair.
    """
    late = F.col("DepDelay") >= LATE_MINUTES
    disrupted = _true(F.col("Cancelled") == 1) | _true(F.col("Diverted") == 1) | _true(late)
    days = (
        distinct_records(flights)
        .groupBy("Origin", F.col("FlightDate").try_cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(disrupted).alias("disrupted"))
    )
    earlier = days.select(
        "Origin", "day", F.expr("cast(10 * disrupted div flights as int)").alias("band"),
        F.explode(F.sequence(F.lit(1), F.lit(days_after))).alias("days_after"),
    ).withColumn("day", F.date_add("day", F.col("days_after")))
    return (
        earlier.join(days, ["Origin", "day"])
        .groupBy("band", "days_after")
        .agg(
            F.count(F.lit(1)).alias("day_pairs"),
            F.sum("flights").alias("flights"),
            F.sum("disrupted").alias("disrupted"),
        )
        .withColumn("disrupted_share", F.col("disrupted") / F.col("flights"))
    )


def route_carrier_ranking(flights: DataFrame) -> DataFrame:
    """Carriers of every route, ranked by the share of their flights that leave on time.

    Cancelled and diverted flights are never on time. Flights of which neither that nor a departure
    delay is known are not judged. Carriers with equal shares have the same rank.
    """
    cancelled, diverted = _true(F.col("Cancelled") == 1), _true(F.col("Diverted") == 1)
    on_time = ~cancelled & ~diverted & (F.col("DepDelay") < LATE_MINUTES)
    carriers = distinct_records(flights).groupBy("Origin", "Dest", "Reporting_Airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(cancelled | diverted | F.col("DepDelay").isNotNull()).alias("judged"),
        F.count_if(on_time).alias("on_time"),
        F.avg(F.when(F.col("Cancelled") == 0, F.col("DepDelay"))).alias("mean_delay"),
    )
    share = F.try_divide("on_time", "judged")
    # One row per carrier: a route's window is small.
    route = Window.partitionBy("Origin", "Dest").orderBy(F.col("on_time_share").desc_nulls_last())
    return carriers.withColumn("on_time_share", share).select(
        "Origin", "Dest", "Reporting_Airline", "flights", "cancelled", "judged", "on_time", "on_time_share",
        "mean_delay", F.when(F.col("on_time_share").isNotNull(), F.rank().over(route)).cast("int").alias("rank"),
    )


def run_disruption_aftermath(spark: SparkSession, root: str) -> DataFrame:
    return disruption_aftermath(tables.flights(spark, root))


def run_route_carrier_ranking(spark: SparkSession, root: str) -> DataFrame:
    return route_carrier_ranking(tables.flights(spark, root))


# Reference SQL (DuckDB) -------------------------------------------------------------

_DISTINCT_SQL = f"SELECT DISTINCT {', '.join(tables.FLIGHT_RECORD_KEY)} FROM flight_records"

DISRUPTION_AFTERMATH_SQL = f"""
WITH days AS (
  SELECT Origin, CAST(FlightDate AS DATE) AS day, count(*) AS flights,
         count(*) FILTER (WHERE Cancelled = 1 OR Diverted = 1 OR DepDelay >= {LATE_MINUTES}) AS disrupted
  FROM ({_DISTINCT_SQL}) GROUP BY ALL
)
SELECT CAST(10 * a.disrupted // a.flights AS INTEGER) AS band, CAST(b.day - a.day AS INTEGER) AS days_after,
       count(*) AS day_pairs, CAST(sum(b.flights) AS BIGINT) AS flights,
       CAST(sum(b.disrupted) AS BIGINT) AS disrupted, sum(b.disrupted) / sum(b.flights) AS disrupted_share
FROM days a JOIN days b ON a.Origin = b.Origin AND b.day - a.day BETWEEN 1 AND 3
GROUP BY ALL
"""

ROUTE_CARRIER_RANKING_SQL = f"""
WITH flights AS (
  SELECT *, coalesce(Cancelled = 1, false) AS off, coalesce(Diverted = 1, false) AS elsewhere FROM ({_DISTINCT_SQL})
), carriers AS (
  SELECT Origin, Dest, Reporting_Airline, count(*) AS flights, count(*) FILTER (WHERE off) AS cancelled,
         count(*) FILTER (WHERE off OR elsewhere OR DepDelay IS NOT NULL) AS judged,
         count(*) FILTER (WHERE NOT off AND NOT elsewhere AND DepDelay < {LATE_MINUTES}) AS on_time,
         avg(DepDelay) FILTER (WHERE Cancelled = 0) AS mean_delay
  FROM flights GROUP BY Origin, Dest, Reporting_Airline
), shares AS (SELECT *, CASE WHEN judged > 0 THEN on_time / judged END AS on_time_share FROM carriers)
SELECT Origin, Dest, Reporting_Airline, flights, cancelled, judged, on_time, on_time_share, mean_delay,
       CASE WHEN on_time_share IS NOT NULL THEN CAST(1 + (
         SELECT count(*) FROM shares b WHERE b.Origin IS NOT DISTINCT FROM a.Origin
           AND b.Dest IS NOT DISTINCT FROM a.Dest AND b.on_time_share > a.on_time_share) AS INTEGER) END AS rank
FROM shares a
"""
