"""The modelling feature table and the flight-level derivations behind it.

Every derivation is a native column expression (no Python UDF): the holiday
distance is computed from calendar rules inside the query, so the feature job
is a single scan-filter-project stage with no shuffle and no lookup join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import date_from_day_index, holiday_distance, leap_day_index, safe_date
from tarmac.functions.clock import clock_hour, pad_clock, wall_clock_at
from tarmac.functions.delay import is_delayed
from tarmac.operators.filters import FEATURE_REQUIRED, cast_flight_columns, operated, require
from tarmac.operators.split import train_flag
from tarmac.session import table_dir
from tarmac.sources import tables
from tarmac.sources.sinks import replace_stored

# Columns of the modelling table, in stored order.
FEATURE_COLUMNS = [
    "DepDelay", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "Distance",
    "Reporting_Airline", "Origin", "Dest", "HDays", "Delayed",
]

# Categorical model inputs, in vector order.
CATEGORY_COLUMNS = ["Month", "DayOfWeek", "DayofMonth", "Reporting_Airline", "Origin", "Dest"]


def feature_rows(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Shape operated flights with a delay and a schedule into the modelling table.

    ``CRSDepTime`` becomes the scheduled hour; ``HDays`` is the distance in days
    to the nearest holiday of the same year; ``Delayed`` flags departures at
    least 15 minutes late. ``keep`` names extra source columns to carry along.
    """
    rows = require(operated(flights), FEATURE_REQUIRED)
    flight_date = safe_date("Year", "Month", "DayofMonth")
    return rows.select(
        F.col("DepDelay").cast("double").alias("DepDelay"),
        F.col("Month").cast("double").alias("Month"),
        F.col("DayofMonth").cast("double").alias("DayofMonth"),
        F.col("DayOfWeek").cast("double").alias("DayOfWeek"),
        clock_hour("CRSDepTime").cast("double").alias("CRSDepTime"),
        F.col("Distance").cast("double").alias("Distance"),
        "Reporting_Airline",
        "Origin",
        "Dest",
        holiday_distance(flight_date).alias("HDays"),
        is_delayed("DepDelay").alias("Delayed"),
        *keep,
    )


def holiday_distances(flights: DataFrame) -> DataFrame:
    """Each flight with its distance in days to the nearest same-year holiday."""
    return flights.select(
        "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin",
        holiday_distance(safe_date("Year", "Month", "DayofMonth")).alias("HDays"),
    )


def row_counts(flights: DataFrame) -> DataFrame:
    """Raw rows, operated rows and rows reaching the feature table, in one pass."""
    op = F.col("Cancelled") == 0
    feat = op & F.col("DepDelay").isNotNull() & F.col("CRSDepTime").isNotNull()
    return flights.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(op).alias("operated"),
        F.count_if(feat).alias("feature_rows"),
    )


def departure_timestamps(flights: DataFrame) -> DataFrame:
    """Padded clock text and scheduled and actual departure timestamps (wall clock)."""
    return flights.select(
        "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "DepTime",
        pad_clock("DepTime").alias("dep_text"),
        wall_clock_at("Year", "Month", "DayofMonth", "DepTime").alias("period"),
        wall_clock_at("Year", "Month", "DayofMonth", "CRSDepTime").alias("sched_period"),
    )


def day_index_dates(flights: DataFrame) -> DataFrame:
    """Every flown date with its chart day index and the date the index maps back to."""
    dates = flights.select(F.col("FlightDate").try_cast("date").alias("FlightDate")).distinct()
    return dates.select(
        "FlightDate",
        F.year("FlightDate").alias("Year"),
        leap_day_index("FlightDate").alias("day_index"),
    ).withColumn("back", date_from_day_index("Year", "day_index"))


def category_index(features: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Category numbering of the model's indexers: most frequent first, ties by text.

    Values are compared as text (doubles read '1.0', '10.0'). The per-column
    counts are partial aggregates, and only the distinct categories (bounded by
    the number of airports, carriers and calendar values) reach the window.
    """
    pairs = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
            for c in columns
        ])
    )
    counts = (
        features.select(pairs.alias("p"))
        .select("p.column_name", "p.category")
        .where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("category"))
    return counts.select(
        "column_name", "category", (F.row_number().over(order) - 1).cast("int").alias("idx"),
        "frequency",
    )


def with_split_flag(features: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Feature rows with ``is_train``, a repeatable 70/30 split keyed on row values."""
    return features.withColumn("is_train", train_flag(FEATURE_COLUMNS, train_share))


def route_distances(flights: DataFrame) -> DataFrame:
    """Rows and mean recorded distance of every (Origin, Dest) route."""
    return flights.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("Distance").alias("distance")
    )


# Sinks --------------------------------------------------------------------------------


def store_feature_table(
    features: DataFrame,
    path: str,
    jdbc_url: str | None = None,
    jdbc_table: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Replace the Parquet feature table and, optionally, a database copy of it.

    The database copy is loaded from the written Parquet rather than by
    recomputing the plan, so both stores hold the same rows. Both writes
    replace earlier output, so rerunning after a stop converges on the same rows.
    """
    stored = replace_stored(features, path)
    if jdbc_url:
        stored.write.jdbc(jdbc_url, jdbc_table or "flight_data", mode="overwrite",
                          properties=jdbc_properties or {})
    return stored


# Jobs -------------------------------------------------------------------------------


def run_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored feature table and return it."""
    return store_feature_table(feature_rows(tables.flights(spark, root)), table_dir(spark, root, "flight-features"))


def run_holiday_distance(spark: SparkSession, root: str) -> DataFrame:
    return holiday_distances(tables.flights(spark, root))


def run_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return row_counts(tables.flights(spark, root))


def run_column_casts(spark: SparkSession, root: str) -> DataFrame:
    return cast_flight_columns(tables.flights(spark, root))


def run_required_fields(
    spark: SparkSession, root: str, columns: Sequence[str] = FEATURE_REQUIRED
) -> DataFrame:
    return require(tables.flights(spark, root), columns)


def run_operated(spark: SparkSession, root: str) -> DataFrame:
    return operated(tables.flights(spark, root))


def run_departure_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return departure_timestamps(tables.flights(spark, root))


def run_day_index_dates(spark: SparkSession, root: str) -> DataFrame:
    return day_index_dates(tables.flights(spark, root))


def run_category_index(spark: SparkSession, root: str) -> DataFrame:
    return category_index(feature_rows(tables.flights(spark, root)))


def run_split(spark: SparkSession, root: str) -> DataFrame:
    return with_split_flag(feature_rows(tables.flights(spark, root)))


def run_route_distances(spark: SparkSession, root: str) -> DataFrame:
    return route_distances(tables.flights(spark, root))


def run_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A handful of raw flight rows for a quick look, in no set order."""
    return tables.flights(spark, root).limit(n)


# Reference SQL (DuckDB) -------------------------------------------------------------

# Holiday dates of every year in flight_records, by the same calendar rules.
_HOLIDAYS_SQL = """
yrs AS (SELECT DISTINCT Year AS y FROM flight_records WHERE Year IS NOT NULL),
ez AS (
  SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM yrs
), ez2 AS (
  SELECT y, a, b, c, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM ez
), ez3 AS (
  SELECT *, (19 * a + b - d - ((b - f + 1) // 3) + 15) % 30 AS h FROM ez2
), ez4 AS (
  SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM ez3
), ez5 AS (
  SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM ez4
), cal AS (
  SELECT y,
    make_date(y, 1, 1) AS h1,
    make_date(y, 1, 1) + CAST((8 - isodow(make_date(y, 1, 1))) % 7 + 14 AS INTEGER) AS h2,
    make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INTEGER),
              CAST((h + l - 7 * m + 114) % 31 + 1 AS INTEGER)) AS h3,
    make_date(y, 5, 25) + CAST((8 - isodow(make_date(y, 5, 25))) % 7 AS INTEGER) AS h4,
    make_date(y, 7, 4) AS h5,
    make_date(y, 9, 1) + CAST((8 - isodow(make_date(y, 9, 1))) % 7 AS INTEGER) AS h6,
    make_date(y, 10, 1) + CAST((8 - isodow(make_date(y, 10, 1))) % 7 + 7 AS INTEGER) AS h7,
    make_date(y, 11, 11) AS h8,
    make_date(y, 11, 1) + CAST((11 - isodow(make_date(y, 11, 1))) % 7 + 21 AS INTEGER) AS h9,
    make_date(y, 12, 25) AS h10
  FROM ez5
)"""

_HDAYS_SQL = """CAST(least(abs(fd - h1), abs(fd - h2), abs(fd - h3), abs(fd - h4), abs(fd - h5),
      abs(fd - h6), abs(fd - h7), abs(fd - h8), abs(fd - h9), abs(fd - h10)) AS DOUBLE)"""

# Flight date of the parts, NULL when it does not exist.
_FLIGHT_DATE_SQL = "TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)"

FEATURE_TABLE_SQL = f"""
WITH {_HOLIDAYS_SQL},
f AS (
  SELECT *, {_FLIGHT_DATE_SQL} AS fd FROM flight_records
  WHERE Cancelled = 0 AND DepDelay IS NOT NULL AND CRSDepTime IS NOT NULL
)
SELECT DepDelay, CAST(Month AS DOUBLE) AS Month, CAST(DayofMonth AS DOUBLE) AS DayofMonth,
       CAST(DayOfWeek AS DOUBLE) AS DayOfWeek, CAST(floor(CRSDepTime / 100) AS DOUBLE) AS CRSDepTime,
       Distance, Reporting_Airline, Origin, Dest, {_HDAYS_SQL} AS HDays,
       CASE WHEN DepDelay >= 15 THEN 1.0 ELSE 0.0 END AS Delayed
FROM f LEFT JOIN cal ON cal.y = year(f.fd)
"""

HOLIDAY_DISTANCE_SQL = f"""
WITH {_HOLIDAYS_SQL},
f AS (SELECT *, {_FLIGHT_DATE_SQL} AS fd FROM flight_records)
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, {_HDAYS_SQL} AS HDays
FROM f LEFT JOIN cal ON cal.y = year(f.fd)
"""

ROW_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE Cancelled = 0) AS operated,
       count(*) FILTER (WHERE Cancelled = 0 AND DepDelay IS NOT NULL AND CRSDepTime IS NOT NULL)
         AS feature_rows
FROM flight_records
"""

COLUMN_CASTS_SQL = """
SELECT TRY_CAST(Year AS INTEGER) AS Year, CAST(Month AS DOUBLE) AS Month,
       CAST(DayofMonth AS DOUBLE) AS DayofMonth, CAST(DayOfWeek AS DOUBLE) AS DayOfWeek,
       CAST(CRSDepTime AS DOUBLE) AS CRSDepTime, CAST(DepTime AS DOUBLE) AS DepTime,
       DepDelay, Distance, Reporting_Airline, Origin, Dest,
       TRY_CAST(trunc(TaxiOut) AS INTEGER) AS TaxiOut, TRY_CAST(trunc(TaxiIn) AS INTEGER) AS TaxiIn,
       CRSArrTime, ArrTime, TRY_CAST(trunc(ArrDelay) AS INTEGER) AS ArrDelay,
       TRY_CAST(trunc(Cancelled) AS INTEGER) AS Cancelled,
       TRY_CAST(trunc(Diverted) AS INTEGER) AS Diverted,
       TRY_CAST(trunc(CRSElapsedTime) AS INTEGER) AS CRSElapsedTime,
       TRY_CAST(trunc(ActualElapsedTime) AS INTEGER) AS ActualElapsedTime,
       TRY_CAST(trunc(AirTime) AS INTEGER) AS AirTime,
       TRY_CAST(trunc(CarrierDelay) AS INTEGER) AS CarrierDelay,
       TRY_CAST(trunc(WeatherDelay) AS INTEGER) AS WeatherDelay,
       TRY_CAST(trunc(NASDelay) AS INTEGER) AS NASDelay,
       TRY_CAST(trunc(SecurityDelay) AS INTEGER) AS SecurityDelay,
       TRY_CAST(trunc(LateAircraftDelay) AS INTEGER) AS LateAircraftDelay
FROM flight_records
"""

REQUIRED_FIELDS_SQL = """
SELECT * FROM flight_records WHERE DepDelay IS NOT NULL AND CRSDepTime IS NOT NULL
"""

OPERATED_SQL = "SELECT * FROM flight_records WHERE Cancelled = 0"

# Wall-clock timestamp of the flight date at an hhmm clock, NULL for bad clocks or dates.
_CLOCK_TS_SQL = """CASE WHEN {c} BETWEEN 0 AND 2400 AND {c} % 100 <= 59
     THEN CAST({_d} AS TIMESTAMP) + to_minutes(CAST(({c} // 100) * 60 + {c} % 100 AS BIGINT)) END"""

DEPARTURE_TIMESTAMPS_SQL = f"""
WITH f AS (SELECT *, {_FLIGHT_DATE_SQL} AS fd FROM flight_records)
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, DepTime,
       CASE WHEN length(CAST(DepTime AS VARCHAR)) >= 4 THEN CAST(DepTime AS VARCHAR)
            ELSE lpad(CAST(DepTime AS VARCHAR), 4, '0') END AS dep_text,
       {_CLOCK_TS_SQL.format(c="DepTime", _d="fd")} AS period,
       {_CLOCK_TS_SQL.format(c="CRSDepTime", _d="fd")} AS sched_period
FROM f
"""

DAY_INDEX_DATES_SQL = """
WITH d AS (SELECT DISTINCT TRY_CAST(FlightDate AS DATE) AS FlightDate FROM flight_records),
i AS (
  SELECT FlightDate, CAST(year(FlightDate) AS INTEGER) AS Year,
         CAST(dayofyear(make_date(2000, month(FlightDate), day(FlightDate))) AS INTEGER) AS day_index
  FROM d
), j AS (
  SELECT *, DATE '2000-01-01' + (day_index - 1) AS in2000 FROM i
)
SELECT FlightDate, Year, day_index,
       TRY_CAST(printf('%04d-%02d-%02d', Year, month(in2000), day(in2000)) AS DATE) AS back
FROM j
"""

CATEGORY_INDEX_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
p AS (
  SELECT 'Month' AS column_name, CAST(Month AS VARCHAR) AS category FROM ft
  UNION ALL SELECT 'DayOfWeek', CAST(DayOfWeek AS VARCHAR) FROM ft
  UNION ALL SELECT 'DayofMonth', CAST(DayofMonth AS VARCHAR) FROM ft
  UNION ALL SELECT 'Reporting_Airline', Reporting_Airline FROM ft
  UNION ALL SELECT 'Origin', Origin FROM ft
  UNION ALL SELECT 'Dest', Dest FROM ft
), c AS (
  SELECT column_name, category, count(*) AS frequency FROM p
  WHERE category IS NOT NULL GROUP BY column_name, category
)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category) - 1
            AS INTEGER) AS idx,
       frequency
FROM c
"""

ROUTE_DISTANCES_SQL = """
SELECT Origin, Dest, count(*) AS n_rows, avg(Distance) AS distance
FROM flight_records GROUP BY Origin, Dest
"""
