"""The weather known before a flight leaves, and weather matching written in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_minutes_of_day, is_valid_clock
from tarmac.functions.weather import MATCH_FIELDS, measurement, observation_time
from tarmac.operators.joins import dimension
from tarmac.operators.within import observations_within
from tarmac.plans.enrichment import DEFAULT_TOLERANCE, FLIGHT_ID_COLUMNS, typed_reports, with_departure
from tarmac.sources import tables

HISTORY_SECONDS = 3 * 3600


def departure_weather_history(
    flights: DataFrame, weather: DataFrame, airports: DataFrame, seconds: int = HISTORY_SECONDS
) -> DataFrame:
    """Every flight with a summary of its airport's reports in the ``seconds`` before scheduled departure.

    Reports belong to the airport's own station, and local schedules are turned into UTC. Flights that
    leave an airport at the same time share one summary, so a busy hub is summed up once a minute.
    """
    places = dimension(airports.select(F.col("airport_id").alias("OriginAirportID"), "station", "tz"))
    day = F.col("FlightDate").try_cast("date").cast("timestamp_ntz")
    local = F.when(is_valid_clock("CRSDepTime"), F.timestamp_add("MINUTE", clock_minutes_of_day("CRSDepTime"), day))
    columns = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "CRSDepTime"]
    leaving = flights.join(places, "OriginAirportID", "left").select(
        *columns, "station", F.convert_timezone(F.col("tz"), F.lit("UTC"), local).alias("departs_utc"))
    reports = weather.select(
        "station", observation_time("valid").alias("at"), *(measurement(c).alias(c) for c in ("tmpf", "sknt", "gust", "vsby", "p01i")),
        F.split("wxcodes", " +").alias("codes"))
    moments = leaving.select("station", "departs_utc").distinct()
    pairs = observations_within(moments, reports, ["station"], "departs_utc", "at", seconds, 0)
    words = F.array_except(F.array_distinct(F.flatten(F.collect_set("seen.codes"))), F.array(F.lit("M"), F.lit("")))
    summary = pairs.groupBy("station", "departs_utc").agg(
        F.count_distinct("seen.at").alias("reports"), F.min("seen.tmpf").alias("min_tmpf"), F.max("seen.sknt").alias("max_sknt"),
        F.max("seen.gust").alias("max_gust"), F.min("seen.vsby").alias("min_vsby"), F.max("seen.p01i").alias("max_p01i"),
        F.array_sort(words).alias("codes"))
    return leaving.join(summary, ["station", "departs_utc"], "left").select(
        *columns, "departs_utc", F.coalesce("reports", F.lit(0)).cast("long").alias("reports"), "min_tmpf", "max_sknt", "max_gust",
        "min_vsby", "max_p01i", F.coalesce("codes", F.array().cast("array<string>")).alias("codes"))


# Matching in SQL ----------------------------------------------------------------------


def register_views(flights: DataFrame, weather: DataFrame, seconds: int = DEFAULT_TOLERANCE) -> None:
    """Expose flights, reports and their bounded pairs to SQL.

    ``flight`` has ``period``, the actual departure; ``weather`` has ``periodw`` and numbers; ``nearby`` has each
    origin and period of a flight with each report of that station at most ``seconds`` away, and ``time_diff``.
    """
    departed, reports = with_departure(flights), typed_reports(weather)
    moments = departed.select(F.col("Origin").alias("station"), "period").distinct()
    pairs = observations_within(moments, reports, ["station"], "period", "periodw", seconds, seconds)
    gap = F.abs(F.timestamp_diff("SECOND", F.col("period"), F.col("seen.periodw")))
    departed.createOrReplaceTempView("flight")
    reports.createOrReplaceTempView("weather")
    pairs.select(F.col("station").alias("Origin"), "period", gap.alias("time_diff"), "seen.periodw", *(f"seen.{c}" for c in MATCH_FIELDS)).createOrReplaceTempView("nearby")


_IDS = ", ".join(FLIGHT_ID_COLUMNS)
#: Spark SQL over the views of :func:`register_views`: every flight with its nearest report, if one is near.
NEAREST_REPORT_QUERY = f"""
WITH nearest AS (
  SELECT Origin, period, min(struct(time_diff, periodw, {", ".join(MATCH_FIELDS)})) AS report
  FROM nearby GROUP BY Origin, period
)
SELECT {_IDS}, period, report.periodw, report.time_diff, {", ".join(f"report.{c}" for c in MATCH_FIELDS)}
FROM flight LEFT JOIN nearest USING (Origin, period)
"""


# Jobs -------------------------------------------------------------------------------


def run_departure_weather_history(spark: SparkSession, root: str) -> DataFrame:
    return departure_weather_history(tables.flights(spark, root), tables.weather(spark, root), tables.airports(spark, root))


def run_nearest_in_sql(spark: SparkSession, root: str) -> DataFrame:
    """Nearest report within an hour of departure, asked for in SQL."""
    register_views(tables.flights(spark, root), tables.weather(spark, root))
    return spark.sql(NEAREST_REPORT_QUERY)


# Reference SQL (DuckDB) -------------------------------------------------------------

_NUMBER = lambda c: f"CASE WHEN regexp_full_match({c}, '\\s*[-+]?(\\d+\\.?\\d*|\\.\\d+)\\s*') THEN CAST({c} AS DOUBLE) END"
DEPARTURE_WEATHER_HISTORY_SQL = f"""
WITH f AS (
  SELECT row_number() OVER () AS id, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, CRSDepTime, station,
    ((CAST(TRY_CAST(FlightDate AS DATE) AS TIMESTAMP) + to_minutes(CAST(CASE WHEN CRSDepTime BETWEEN 0 AND 2400 AND CRSDepTime % 100 < 60
      THEN CRSDepTime // 100 * 60 + CRSDepTime % 100 END AS BIGINT))) AT TIME ZONE tz) AT TIME ZONE 'UTC' AS departs_utc
  FROM flight_records LEFT JOIN airports ON airport_id = OriginAirportID
), w AS (SELECT *, TRY_STRPTIME(valid, '%Y-%m-%d %H:%M') AS t FROM weather_obs)
SELECT any_value(FlightDate), any_value(Reporting_Airline), any_value(Flight_Number_Reporting_Airline), any_value(f.Origin),
  any_value(CRSDepTime), any_value(departs_utc), count(DISTINCT t), min({_NUMBER("tmpf")}), max({_NUMBER("sknt")}), max({_NUMBER("gust")}),
  min({_NUMBER("vsby")}), max({_NUMBER("p01i")}),
  list_sort(list_filter(list_distinct(flatten(coalesce(list(string_split(wxcodes, ' ')), []))), lambda c: c <> 'M' AND c <> ''))
FROM f LEFT JOIN w ON f.station = w.station AND t BETWEEN departs_utc - INTERVAL 3 HOUR AND departs_utc
GROUP BY id
"""
