"""Aircraft rotations and how delay spreads along them.

An aircraft flies a chain of legs each day; the destination of one leg is the
origin of the next. Legs are ordered with a window partitioned by (tail
number, flight date), so each partition holds one aircraft-day - a few legs -
and the work spreads evenly however skewed carriers or airports are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_minutes_of_day
from tarmac.sources import tables

# Minimum scheduled turn (minutes) an aircraft needs between legs; turn time above
# it is slack that can absorb an inbound delay.
DEFAULT_MIN_TURN = 30

# Order of legs within an aircraft-day (NULLs last). The remaining record columns
# follow as tie-breakers so that the numbering is the same on every run.
LEG_ORDER = ["CRSDepTime", "Flight_Number_Reporting_Airline", "Origin", "Dest", "DepTime", "ArrDelay"]
TIE_ORDER = tables.CAUSE_COLUMNS + [
    c for c in tables.FLIGHT_RECORD_KEY if c not in LEG_ORDER + tables.CAUSE_COLUMNS
]
CAUSE_NAMES = dict(zip(tables.CAUSE_COLUMNS, ["carrier", "weather", "nas", "security", "late_aircraft"]))


def distinct_records(flights: DataFrame) -> DataFrame:
    """Flight records with re-deliveries and exact repeats collapsed (landing time ignored)."""
    return flights.groupBy(*tables.FLIGHT_RECORD_KEY).agg(F.min("landed_at").alias("landed_at"))


def _aircraft_days(flights: DataFrame) -> DataFrame:
    """Distinct records with a tail number, clustered by (tail number, flight date).

    Clustering first lets the deduplication and the leg window share one
    shuffle: both need the rows of an aircraft-day together.
    """
    clustered = flights.where(F.col("Tail_Number").isNotNull()).repartition(
        "Tail_Number", "FlightDate"
    )
    return distinct_records(clustered)


def legs(flights: DataFrame) -> DataFrame:
    """Every distinct record with a tail number, numbered as a leg of its aircraft-day.

    Adds ``leg`` (1..), the previous leg's destination, arrival delay and
    scheduled arrival clock, and ``connected`` (previous destination = origin).
    """
    order = [F.col(c).asc_nulls_last() for c in LEG_ORDER + TIE_ORDER]
    day = Window.partitionBy("Tail_Number", "FlightDate").orderBy(*order)
    return (
        _aircraft_days(flights)
        .select(
            "*",
            F.row_number().over(day).cast("int").alias("leg"),
            F.lag("Dest").over(day).alias("prev_dest"),
            F.lag("ArrDelay").over(day).alias("prev_arr_delay"),
            F.lag("CRSArrTime").over(day).alias("prev_crs_arr"),
        )
        .withColumn("connected", F.when(F.col("leg") > 1, F.col("prev_dest") == F.col("Origin")))
        .withColumn(
            "turn_minutes",
            (clock_minutes_of_day("CRSDepTime") - clock_minutes_of_day("prev_crs_arr")).cast("int"),
        )
    )


def rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's legs of a day as a chain, linked to the previous leg."""
    return legs(flights).select(
        "Tail_Number", "FlightDate", "leg", "Reporting_Airline", "Flight_Number_Reporting_Airline",
        "Origin", "Dest", "CRSDepTime", "DepDelay", "prev_dest", "prev_arr_delay", "turn_minutes",
        "connected",
    )


def _chained(flights: DataFrame) -> DataFrame:
    """Legs with ``hit`` (delayed by the same aircraft arriving late) and a chain id."""
    day = Window.partitionBy("Tail_Number", "FlightDate").orderBy("leg")
    hit = F.coalesce(
        (F.col("leg") > 1) & F.col("connected") & (F.col("LateAircraftDelay") > 0), F.lit(False)
    )
    return legs(flights).withColumn("hit", hit).withColumn(
        "chain", F.sum(F.when(~F.col("hit"), 1).otherwise(0)).over(
            day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    )


def late_aircraft_chains(flights: DataFrame) -> DataFrame:
    """Runs of consecutive legs delayed by the same aircraft arriving late.

    A chain starts at a leg that was not hit and continues through every
    following hit leg; chains with at least one hit leg are reported.
    """
    grouped = _chained(flights).groupBy("Tail_Number", "FlightDate", "chain").agg(
        F.min(F.struct("leg", "Origin", "DepDelay")).alias("start"),
        F.count_if("hit").cast("int").alias("legs_hit"),
        F.sum(F.when(F.col("hit"), F.col("LateAircraftDelay"))).alias("total_late"),
    )
    return grouped.where(F.col("legs_hit") > 0).select(
        "Tail_Number", "FlightDate", F.col("start.leg").alias("start_leg"),
        F.col("start.Origin").alias("Origin"), F.col("start.DepDelay").alias("DepDelay"),
        "legs_hit", "total_late",
    )


def ripple_root_causes(flights: DataFrame) -> DataFrame:
    """Delay passed on by late aircraft, by the airport and cause of the leg where it began.

    ``cause`` is the delay column with most minutes on that leg (the first of them on a tie), or
    ``none``. ``spread_minutes`` are the late-aircraft minutes of all legs hit from there.
    """
    most = F.greatest(*tables.CAUSE_COLUMNS)
    cause = F.coalesce(*(F.when((most > 0) & (F.col(c) == most), name) for c, name in CAUSE_NAMES.items()), F.lit("none"))
    runs = _chained(flights).withColumn("cause", cause).groupBy("Tail_Number", "FlightDate", "chain").agg(
        F.min(F.struct("leg", "Origin", "cause")).alias("root"),
        F.count_if("hit").alias("legs_hit"),
        F.sum(F.when(F.col("hit"), F.col("LateAircraftDelay"))).alias("minutes"),
    )
    return runs.where(F.col("legs_hit") > 0).groupBy("root.Origin", "root.cause").agg(
        F.count(F.lit(1)).alias("roots"), F.sum("legs_hit").alias("hit_legs"), F.sum("minutes").alias("spread_minutes")
    )


def propagation_effect(flights: DataFrame, min_turn: int = DEFAULT_MIN_TURN) -> DataFrame:
    """How an inbound delay spreads along a rotation, and what would stop it.

    Per leg: the inbound arrival delay, the scheduled slack (turn time above
    ``min_turn``), the delay expected to pass on (``inbound - slack``, not below
    zero), and the recorded late-aircraft delay. A leg that no other leg leads
    into, such as the first of the day, has no inbound delay and no slack; it is
    where a delay starts. Where the turn time is unknown, so is the expected delay.
    The chain columns answer the what-ifs: ``downstream_late`` is the
    late-aircraft delay recorded on the later legs of the same run, which
    cancelling this leg's aircraft rotation at this point would have removed,
    and ``buffer_to_stop`` is the extra turn time that would have absorbed the
    inbound delay here, stopping the spread.
    """
    legs_ = _chained(flights)
    run = Window.partitionBy("Tail_Number", "FlightDate", "chain").orderBy("leg")
    later = run.rowsBetween(1, Window.unboundedFollowing)
    connected = F.coalesce(F.col("connected"), F.lit(False))
    spare = F.col("turn_minutes") - F.lit(min_turn)
    slack = F.when(connected, F.when(spare > 0, spare).when(spare <= 0, 0))
    inbound = F.when(connected & (F.col("prev_arr_delay") > 0), F.col("prev_arr_delay")).otherwise(F.lit(0.0))
    passed_on = inbound - slack
    expected = F.when(inbound == 0, F.lit(0.0)).when(passed_on > 0, passed_on).when(passed_on <= 0, F.lit(0.0))
    late = F.when(F.col("hit"), F.col("LateAircraftDelay")).otherwise(F.lit(0.0))
    return legs_.select(
        "Tail_Number", "FlightDate", "leg", "Reporting_Airline", "Origin", "Dest",
        F.col("DepDelay"),
        inbound.alias("inbound_delay"),
        slack.cast("int").alias("slack_minutes"),
        expected.alias("expected_carry"),
        F.coalesce(F.col("LateAircraftDelay"), F.lit(0.0)).alias("late_aircraft"),
        F.col("hit").alias("delayed_by_inbound"),
        F.coalesce(F.sum(late).over(later), F.lit(0.0)).alias("downstream_late"),
        F.coalesce(F.count_if(F.col("hit")).over(later), F.lit(0)).cast("int").alias("downstream_legs"),
        F.when(F.col("hit"), expected).otherwise(F.lit(0.0)).alias("buffer_to_stop"),
    )


def propagation_by_airport(flights: DataFrame) -> DataFrame:
    """Per origin airport and month: how often a late inbound aircraft delays the departure.

    Over operated connected legs (not the first of the aircraft-day, origin =
    previous destination): ``connected_legs``, ``delayed_by_inbound`` (late-aircraft delay
    recorded), their ratio ``share_delayed``, and ``mean_carried``, the mean
    late-aircraft minutes of the delayed legs.
    """
    legs_ = legs(flights).where(F.col("connected") & (F.col("Cancelled") == 0))
    hit = F.col("LateAircraftDelay") > 0
    grouped = legs_.groupBy("Origin", "Year", "Month").agg(
        F.count(F.lit(1)).alias("connected_legs"),
        F.count_if(hit).alias("delayed_by_inbound"),
        F.avg(F.when(hit, F.col("LateAircraftDelay"))).alias("mean_carried"),
    )
    return grouped.select(
        "Origin", "Year", "Month", "connected_legs", "delayed_by_inbound",
        (F.col("delayed_by_inbound") / F.col("connected_legs")).alias("share_delayed"),
        "mean_carried",
    )


def run_propagation_by_airport(spark: SparkSession, root: str) -> DataFrame:
    return propagation_by_airport(tables.flights(spark, root))


def run_rotations(spark: SparkSession, root: str) -> DataFrame:
    return rotations(tables.flights(spark, root))


def run_late_aircraft_chains(spark: SparkSession, root: str) -> DataFrame:
    return late_aircraft_chains(tables.flights(spark, root))


def run_ripple_root_causes(spark: SparkSession, root: str) -> DataFrame:
    return ripple_root_causes(tables.flights(spark, root))


def run_propagation_effect(spark: SparkSession, root: str) -> DataFrame:
    return propagation_effect(tables.flights(spark, root))


# Reference SQL (DuckDB) -------------------------------------------------------------

_KEY = ", ".join(tables.FLIGHT_RECORD_KEY)
_ORDER_SQL = ", ".join(f"{c} NULLS LAST" for c in LEG_ORDER + TIE_ORDER)
_MIN_SQL = "(({c} // 100) * 60 + ({c} - ({c} // 100) * 100))"

_LEGS_SQL = f"""
WITH d AS (SELECT DISTINCT {_KEY} FROM flight_records WHERE Tail_Number IS NOT NULL),
l AS (
  SELECT *,
    CAST(row_number() OVER w AS INTEGER) AS leg,
    lag(Dest) OVER w AS prev_dest, lag(ArrDelay) OVER w AS prev_arr_delay,
    lag(CRSArrTime) OVER w AS prev_crs_arr
  FROM d WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY {_ORDER_SQL})
)"""

ROTATIONS_SQL = f"""
{_LEGS_SQL}
SELECT Tail_Number, FlightDate, leg, Reporting_Airline, Flight_Number_Reporting_Airline, Origin,
       Dest, CRSDepTime, DepDelay, prev_dest, prev_arr_delay,
       CAST({_MIN_SQL.format(c="CRSDepTime")} - {_MIN_SQL.format(c="prev_crs_arr")} AS INTEGER)
         AS turn_minutes,
       CASE WHEN leg > 1 THEN prev_dest = Origin END AS connected
FROM l
"""

LATE_AIRCRAFT_CHAINS_SQL = f"""
{_LEGS_SQL},
h AS (
  SELECT *, coalesce(leg > 1 AND prev_dest = Origin AND LateAircraftDelay > 0, false) AS hit FROM l
), c AS (
  SELECT *, sum(CASE WHEN hit THEN 0 ELSE 1 END) OVER (PARTITION BY Tail_Number, FlightDate
           ORDER BY leg ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM h
)
SELECT Tail_Number, FlightDate, CAST(min(leg) AS INTEGER) AS start_leg,
       list(Origin ORDER BY leg)[1] AS Origin, list(DepDelay ORDER BY leg)[1] AS DepDelay,
       CAST(count(*) FILTER (WHERE hit) AS INTEGER) AS legs_hit,
       sum(LateAircraftDelay) FILTER (WHERE hit) AS total_late
FROM c GROUP BY Tail_Number, FlightDate, chain
HAVING count(*) FILTER (WHERE hit) > 0
"""

_MOST_SQL = f"greatest({', '.join(tables.CAUSE_COLUMNS)})"
_CAUSE_SQL = " ".join(f"WHEN {_MOST_SQL} > 0 AND {c} = {_MOST_SQL} THEN '{name}'" for c, name in CAUSE_NAMES.items())

RIPPLE_ROOT_CAUSES_SQL = f"""
{_LEGS_SQL},
h AS (
  SELECT *, coalesce(leg > 1 AND prev_dest = Origin AND LateAircraftDelay > 0, false) AS hit,
         CASE {_CAUSE_SQL} ELSE 'none' END AS cause
  FROM l
), spread AS (
  SELECT LateAircraftDelay AS minutes,
         (SELECT max(r.leg) FROM h r WHERE r.Tail_Number = h.Tail_Number AND r.FlightDate = h.FlightDate
            AND r.leg < h.leg AND NOT r.hit) AS root_leg, Tail_Number, FlightDate
  FROM h WHERE hit
)
SELECT r.Origin, r.cause, count(DISTINCT (r.Tail_Number, r.FlightDate, r.leg)) AS roots,
       count(*) AS hit_legs, sum(minutes) AS spread_minutes
FROM spread s JOIN h r ON r.Tail_Number = s.Tail_Number AND r.FlightDate = s.FlightDate AND r.leg = s.root_leg
GROUP BY r.Origin, r.cause
"""

PROPAGATION_BY_AIRPORT_SQL = f"""
{_LEGS_SQL}
SELECT Origin, Year, Month, count(*) AS connected_legs,
       count(*) FILTER (WHERE LateAircraftDelay > 0) AS delayed_by_inbound,
       (count(*) FILTER (WHERE LateAircraftDelay > 0)) / count(*) AS share_delayed,
       avg(LateAircraftDelay) FILTER (WHERE LateAircraftDelay > 0) AS mean_carried
FROM l WHERE leg > 1 AND prev_dest = Origin AND Cancelled = 0
GROUP BY Origin, Year, Month
"""
