"""Delay reports behind the dashboard charts.

Each report is one or two aggregations with map-side partial aggregation, so
a hot key (a hub airport, the busiest carrier) is pre-combined in every task
before the shuffle and never gathers its raw rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import leap_day_index, weekday_label
from tarmac.functions.clock import clock_hour
from tarmac.functions.delay import clamp_delay, severity_band
from tarmac.operators.filters import in_heatmap_cell, operated, require
from tarmac.operators.joins import dimension
from tarmac.sources import tables

# Rank error allowed for approximate quantiles: 1 / accuracy of the sketch.
QUANTILE_ACCURACY = 10_000


def _heatmap_rows(flights: DataFrame) -> DataFrame:
    return require(operated(flights), ("DepDelay", "CRSDepTime")).select(
        F.col("DayOfWeek").cast("int").alias("DayOfWeek"),
        clock_hour("CRSDepTime").alias("hour"),
        clamp_delay("DepDelay").alias("delay"),
    )


def delay_heatmap(flights: DataFrame) -> DataFrame:
    """Mean departure delay per weekday and scheduled hour, early departures as zero.

    One row per cell with flights, with chart labels and a five-step band.
    """
    cells = _heatmap_rows(flights).groupBy("DayOfWeek", "hour").agg(
        F.avg("delay").alias("mean_delay"), F.count(F.lit(1)).alias("flights")
    )
    return cells.select(
        "DayOfWeek",
        "hour",
        weekday_label("DayOfWeek").alias("weekday_label"),
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour_label"),
        "mean_delay",
        "flights",
        severity_band("mean_delay").alias("band"),
    )


def heatmap_nested(heatmap: DataFrame) -> DataFrame:
    """One row per weekday holding its hourly cells in ascending hour order."""
    cell = F.struct(
        F.col("hour"), F.col("mean_delay"), F.col("flights"), F.col("band")
    )
    return heatmap.groupBy("DayOfWeek").agg(
        F.first("weekday_label").alias("weekday_label"),
        F.array_sort(F.collect_list(cell)).alias("cells"),
    )


def flatten_heatmap(nested: DataFrame) -> DataFrame:
    """Inverse of :func:`heatmap_nested`: one row per cell again."""
    return nested.select("DayOfWeek", "weekday_label", F.inline("cells"))


def carrier_breakdown(flights: DataFrame) -> DataFrame:
    """Mean departure delay per carrier within every weekday-hour cell, early as zero."""
    rows = require(operated(flights), ("CRSDepTime",)).select(
        F.col("DayOfWeek").cast("int").alias("DayOfWeek"),
        clock_hour("CRSDepTime").alias("hour"),
        "Reporting_Airline",
        clamp_delay("DepDelay").alias("delay"),
    )
    return rows.groupBy("DayOfWeek", "hour", "Reporting_Airline").agg(
        F.avg("delay").alias("mean_delay"), F.count("delay").alias("flights")
    ).select(
        "DayOfWeek", "hour", "Reporting_Airline",
        weekday_label("DayOfWeek").alias("weekday_label"), "mean_delay", "flights",
    )


def daily_causes(flights: DataFrame) -> DataFrame:
    """Daily mean delay by cause per carrier, with the chart's leap-year day index."""
    rows = operated(flights).select(
        F.col("FlightDate").try_cast("date").alias("FlightDate"),
        F.col("Reporting_Airline").alias("UniqueCarrier"),
        *tables.CAUSE_COLUMNS,
    )
    grouped = rows.groupBy("FlightDate", "UniqueCarrier").agg(
        *[F.avg(c).alias(f"Avg{c}") for c in tables.CAUSE_COLUMNS],
        F.count(F.lit(1)).alias("flights"),
        F.count("CarrierDelay").alias("with_causes"),
    )
    return grouped.select(
        F.year("FlightDate").alias("Year"),
        "FlightDate",
        "UniqueCarrier",
        leap_day_index("FlightDate").alias("day_index"),
        *[f"Avg{c}" for c in tables.CAUSE_COLUMNS],
        "flights",
        "with_causes",
    )


def series_bounds(causes: DataFrame) -> DataFrame:
    """First and last day and each cause's peak for every carrier-year series."""
    names = ["max_carrier", "max_weather", "max_nas", "max_security", "max_late_aircraft"]
    return causes.groupBy("UniqueCarrier", "Year").agg(
        F.min("FlightDate").alias("first_date"),
        F.max("FlightDate").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        *[F.max(f"Avg{c}").alias(n) for c, n in zip(tables.CAUSE_COLUMNS, names)],
    )


def carrier_year(causes: DataFrame, year: int, carrier: str) -> DataFrame:
    """One carrier's daily cause series for one year, in day-index order."""
    return causes.where(
        (F.col("Year") == year) & (F.col("UniqueCarrier") == carrier)
    ).orderBy("day_index")


def airport_delay(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean departure delay and flight count per origin, with the airport's coordinates."""
    per_origin = operated(flights).groupBy("Origin").agg(
        F.count("DepDelay").alias("flights"), F.avg("DepDelay").alias("mean_delay")
    )
    coords = dimension(
        airports.select(F.col("code").alias("Origin"), "airport_name", "lat", "lon")
    )
    return per_origin.join(coords, "Origin", "left").select(
        "Origin", "flights", "mean_delay", "airport_name", "lat", "lon"
    )


def compare_airports(flights: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Daily flights, carriers, mean delay and mean weather delay per chosen airport."""
    rows = operated(flights)
    if codes is not None:
        rows = rows.where(F.col("Origin").isin(list(codes)))
    return rows.groupBy(
        F.col("FlightDate").try_cast("date").alias("FlightDate"), F.col("Origin")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("Reporting_Airline").alias("carriers"),
        F.avg("DepDelay").alias("mean_delay"),
        F.avg("WeatherDelay").alias("mean_weather_delay"),
    )


def hourly_profile(flights: DataFrame) -> DataFrame:
    """Mean departure delay (negatives kept) by scheduled hour of day."""
    return require(operated(flights), ("CRSDepTime",)).groupBy(
        clock_hour("CRSDepTime").alias("hour")
    ).agg(F.count("DepDelay").alias("flights"), F.avg("DepDelay").alias("mean_delay"))


def airport_delay_quantiles(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per origin.

    Uses mergeable quantile sketches, so the aggregation is partial per task and
    its memory per group is bounded by ``accuracy`` regardless of group size.
    """
    rows = require(operated(flights), ("DepDelay",))
    q = F.percentile_approx("DepDelay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("Origin").agg(F.count(F.lit(1)).alias("flights"), q.alias("q")).select(
        "Origin",
        "flights",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heatmap_median(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median delay (early as zero) per weekday and scheduled hour."""
    return _heatmap_rows(flights).groupBy("DayOfWeek", "hour").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("delay", 0.5, accuracy).alias("median_delay"),
    )


def worst_cell(heatmap: DataFrame) -> DataFrame:
    """The heatmap cell with the highest mean delay (ties: earliest weekday, hour)."""
    return heatmap.orderBy(F.desc("mean_delay"), "DayOfWeek", "hour").limit(1)


def busiest_series(causes: DataFrame) -> DataFrame:
    """(Year, UniqueCarrier) of the latest year's busiest carrier."""
    latest = causes.agg(F.max("Year").alias("Year"))
    per_carrier = causes.join(latest, "Year").groupBy("Year", "UniqueCarrier").agg(
        F.sum("flights").alias("n")
    )
    return per_carrier.orderBy(F.desc("n"), "UniqueCarrier").limit(1).select("Year", "UniqueCarrier")


# Jobs over a folder of landed tables -------------------------------------------------


def run_delay_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return delay_heatmap(tables.flights(spark, root))


def run_heatmap_nested(spark: SparkSession, root: str) -> DataFrame:
    return heatmap_nested(delay_heatmap(tables.flights(spark, root)))


def run_carrier_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return carrier_breakdown(tables.flights(spark, root))


def run_daily_causes(spark: SparkSession, root: str) -> DataFrame:
    return daily_causes(tables.flights(spark, root))


def run_series_bounds(spark: SparkSession, root: str) -> DataFrame:
    return series_bounds(daily_causes(tables.flights(spark, root)))


def run_carrier_year_causes(
    spark: SparkSession, root: str, year: int | None = None, carrier: str | None = None
) -> DataFrame:
    """One carrier-year cause series; by default the latest year's busiest carrier."""
    causes = daily_causes(tables.flights(spark, root))
    if year is not None and carrier is not None:
        return carrier_year(causes, year, carrier)
    pick = busiest_series(causes)
    if year is not None:
        pick = pick.withColumn("Year", F.lit(year))
    if carrier is not None:
        pick = pick.withColumn("UniqueCarrier", F.lit(carrier))
    return (
        causes.join(pick, ["Year", "UniqueCarrier"], "left_semi")
        .select(*causes.columns)
        .orderBy("day_index")
    )


def run_airport_delay(spark: SparkSession, root: str) -> DataFrame:
    return airport_delay(tables.flights(spark, root), tables.airports(spark, root))


def run_compare_airports(
    spark: SparkSession, root: str, codes: Sequence[str] | None = None
) -> DataFrame:
    return compare_airports(tables.flights(spark, root), codes)


def run_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_profile(tables.flights(spark, root))


def run_airport_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return airport_delay_quantiles(tables.flights(spark, root))


def run_heatmap_median(spark: SparkSession, root: str) -> DataFrame:
    return heatmap_median(tables.flights(spark, root))


def run_flights_in_cell(
    spark: SparkSession, root: str, weekday: int | None = None, hour: int | None = None
) -> DataFrame:
    """Flights behind one heatmap cell; by default the cell with the worst mean delay."""
    flights = tables.flights(spark, root)
    if weekday is not None and hour is not None:
        return in_heatmap_cell(flights, weekday, hour)
    cell = worst_cell(delay_heatmap(flights)).select("DayOfWeek", "hour")
    if weekday is not None:
        cell = cell.withColumn("DayOfWeek", F.lit(weekday))
    if hour is not None:
        cell = cell.withColumn("hour", F.lit(hour))
    keyed = operated(flights).withColumn("_hour", clock_hour("CRSDepTime"))
    return keyed.join(
        cell.withColumnRenamed("hour", "_hour"), ["DayOfWeek", "_hour"], "left_semi"
    ).select(*flights.columns)


# Reference SQL (DuckDB, over the landed tables as views) --------------------------------

_WEEKDAYS_SQL = "['Mon','Tue','Wed','Thu','Fri','Sat','Sun']"

DELAY_HEATMAP_SQL = f"""
WITH f AS (
  SELECT DayOfWeek, CAST(floor(CRSDepTime / 100) AS INTEGER) AS hour,
         CASE WHEN DepDelay < 0 THEN 0.0 ELSE DepDelay END AS d
  FROM flight_records
  WHERE Cancelled = 0 AND DepDelay IS NOT NULL AND CRSDepTime IS NOT NULL
), g AS (
  SELECT DayOfWeek, hour, avg(d) AS mean_delay, count(*) AS flights
  FROM f GROUP BY DayOfWeek, hour
)
SELECT DayOfWeek, hour, {_WEEKDAYS_SQL}[DayOfWeek] AS weekday_label,
       lpad(CAST(hour AS VARCHAR), 2, '0') AS hour_label, mean_delay, flights,
       CASE WHEN mean_delay <= 0 THEN 0 WHEN mean_delay <= 15 THEN 1 WHEN mean_delay <= 30 THEN 2
            WHEN mean_delay <= 45 THEN 3 ELSE 4 END AS band
FROM g
"""

CARRIER_BREAKDOWN_SQL = f"""
WITH f AS (
  SELECT DayOfWeek, CAST(floor(CRSDepTime / 100) AS INTEGER) AS hour, Reporting_Airline,
         CASE WHEN DepDelay < 0 THEN 0.0 ELSE DepDelay END AS d
  FROM flight_records WHERE Cancelled = 0 AND CRSDepTime IS NOT NULL
)
SELECT DayOfWeek, hour, Reporting_Airline, {_WEEKDAYS_SQL}[DayOfWeek] AS weekday_label,
       avg(d) AS mean_delay, count(d) AS flights
FROM f GROUP BY DayOfWeek, hour, Reporting_Airline
"""

DAILY_CAUSES_SQL = """
WITH f AS (
  SELECT TRY_CAST(FlightDate AS DATE) AS d, Reporting_Airline, CarrierDelay, WeatherDelay,
         NASDelay, SecurityDelay, LateAircraftDelay
  FROM flight_records WHERE Cancelled = 0
)
SELECT CAST(year(d) AS INTEGER) AS Year, d AS FlightDate, Reporting_Airline AS UniqueCarrier,
       CAST(dayofyear(make_date(2000, month(d), day(d))) AS INTEGER) AS day_index,
       avg(CarrierDelay) AS AvgCarrierDelay, avg(WeatherDelay) AS AvgWeatherDelay,
       avg(NASDelay) AS AvgNASDelay, avg(SecurityDelay) AS AvgSecurityDelay,
       avg(LateAircraftDelay) AS AvgLateAircraftDelay,
       count(*) AS flights, count(CarrierDelay) AS with_causes
FROM f GROUP BY d, Reporting_Airline
"""

SERIES_BOUNDS_SQL = f"""
WITH c AS ({DAILY_CAUSES_SQL})
SELECT UniqueCarrier, Year, min(FlightDate) AS first_date, max(FlightDate) AS last_date,
       count(*) AS days, max(AvgCarrierDelay) AS max_carrier, max(AvgWeatherDelay) AS max_weather,
       max(AvgNASDelay) AS max_nas, max(AvgSecurityDelay) AS max_security,
       max(AvgLateAircraftDelay) AS max_late_aircraft
FROM c GROUP BY UniqueCarrier, Year
"""

CARRIER_YEAR_CAUSES_SQL = f"""
WITH c AS ({DAILY_CAUSES_SQL}),
latest AS (SELECT max(Year) AS Year FROM c),
pick AS (
  SELECT c.Year, c.UniqueCarrier FROM c JOIN latest USING (Year)
  GROUP BY c.Year, c.UniqueCarrier ORDER BY sum(flights) DESC, c.UniqueCarrier LIMIT 1
)
SELECT c.* FROM c JOIN pick USING (Year, UniqueCarrier) ORDER BY day_index
"""

AIRPORT_DELAY_SQL = """
SELECT f.Origin, count(f.DepDelay) AS flights, avg(f.DepDelay) AS mean_delay,
       a.airport_name, a.lat, a.lon
FROM (SELECT Origin, DepDelay FROM flight_records WHERE Cancelled = 0) f
LEFT JOIN airports a ON a.code = f.Origin
GROUP BY f.Origin, a.airport_name, a.lat, a.lon
"""

COMPARE_AIRPORTS_SQL = """
SELECT TRY_CAST(FlightDate AS DATE) AS FlightDate, Origin, count(*) AS flights,
       count(DISTINCT Reporting_Airline) AS carriers, avg(DepDelay) AS mean_delay,
       avg(WeatherDelay) AS mean_weather_delay
FROM flight_records WHERE Cancelled = 0
GROUP BY TRY_CAST(FlightDate AS DATE), Origin
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(floor(CRSDepTime / 100) AS INTEGER) AS hour, count(DepDelay) AS flights,
       avg(DepDelay) AS mean_delay
FROM flight_records WHERE Cancelled = 0 AND CRSDepTime IS NOT NULL
GROUP BY 1
"""

FLIGHTS_IN_WORST_CELL_SQL = f"""
WITH h AS ({DELAY_HEATMAP_SQL}),
cell AS (SELECT DayOfWeek, hour FROM h ORDER BY mean_delay DESC, DayOfWeek, hour LIMIT 1)
SELECT f.* FROM flight_records f JOIN cell
  ON f.DayOfWeek = cell.DayOfWeek AND CAST(floor(f.CRSDepTime / 100) AS INTEGER) = cell.hour
WHERE f.Cancelled = 0
"""
