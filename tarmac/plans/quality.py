"""Feed-health checks over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import safe_date
from tarmac.sources import tables

# Rules counted by the flight quality report, in report order.
QUALITY_RULES = [
    "exact_repeat", "redelivered", "bad_clock", "date_mismatch", "operated_no_deptime",
    "null_crsdeptime", "null_distance", "null_tail",
]

_CLOCKS = ["CRSDepTime", "DepTime", "WheelsOff", "WheelsOn", "CRSArrTime", "ArrTime"]


def _bad_clock():
    bad = F.lit(False)
    for c in _CLOCKS:
        col = F.col(c)
        bad = bad | F.coalesce((col % 100 > 59) | (col > 2400), F.lit(False))
    return bad


def flight_quality(flights: DataFrame) -> DataFrame:
    """How many raw flight rows break each data-quality rule (all eight rules, always)."""
    flight_date = F.col("FlightDate").try_cast("date")
    same_date = F.coalesce(flight_date == safe_date("Year", "Month", "DayofMonth"), F.lit(False))
    row_rules = flights.agg(
        F.count_if(_bad_clock()).alias("bad_clock"),
        F.count_if(~same_date).alias("date_mismatch"),
        F.count_if((F.col("Cancelled") == 0) & F.col("DepTime").isNull()).alias("operated_no_deptime"),
        F.count_if(F.col("CRSDepTime").isNull()).alias("null_crsdeptime"),
        F.count_if(F.col("Distance").isNull()).alias("null_distance"),
        F.count_if(F.col("Tail_Number").isNull()).alias("null_tail"),
    )
    # Copies: full rows first, then records ignoring the landing time.
    full = flights.groupBy(*tables.FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    records = full.groupBy(*tables.FLIGHT_RECORD_KEY).agg(
        F.count(F.lit(1)).alias("landings"), F.sum("c").alias("rows")
    )
    copy_rules = records.agg(
        F.coalesce(F.sum("rows") - F.sum("landings"), F.lit(0)).alias("exact_repeat"),
        F.coalesce(F.sum("landings") - F.count(F.lit(1)), F.lit(0)).alias("redelivered"),
    )

    def as_rows(df: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in df.columns)
        return df.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (rule, n_rows)")

    return as_rows(copy_rules).unionByName(as_rows(row_rules))


def station_coverage(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Codes seen as flight origins or weather stations, with counts and which side has them."""
    f = flights.groupBy(F.col("Origin").alias("code")).agg(F.count(F.lit(1)).alias("flights"))
    r = weather.where(F.col("station").isNotNull()).groupBy(F.col("station").alias("code")).agg(
        F.count(F.lit(1)).alias("reports")
    )
    both = f.join(r, "code", "full_outer").where(F.col("code").isNotNull())
    return both.select(
        "code",
        F.coalesce("flights", F.lit(0)).alias("flights"),
        F.coalesce("reports", F.lit(0)).alias("reports"),
        F.when(F.col("flights").isNotNull() & F.col("reports").isNotNull(), "both")
        .when(F.col("flights").isNotNull(), "flights_only")
        .otherwise("reports_only")
        .alias("kind"),
    )


def run_flight_quality(spark: SparkSession, root: str) -> DataFrame:
    return flight_quality(tables.flights(spark, root))


def run_station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return station_coverage(tables.flights(spark, root), tables.weather(spark, root))


# Reference SQL (DuckDB) -------------------------------------------------------------

_BAD_CLOCK_SQL = " OR ".join(
    f"coalesce({c} % 100 > 59 OR {c} > 2400, false)" for c in _CLOCKS
)
_ALL = ", ".join(tables.FLIGHT_COLUMNS)
_KEY = ", ".join(tables.FLIGHT_RECORD_KEY)

FLIGHT_QUALITY_SQL = f"""
WITH f AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS pd
  FROM flight_records
), c AS (
  SELECT count(*) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM flight_records)) AS n_full,
         (SELECT count(*) FROM (SELECT DISTINCT {_KEY} FROM flight_records)) AS n_rec,
         count(*) FILTER (WHERE {_BAD_CLOCK_SQL}) AS bad_clock,
         count(*) FILTER (WHERE NOT coalesce(TRY_CAST(FlightDate AS DATE) = pd, false)) AS date_mismatch,
         count(*) FILTER (WHERE Cancelled = 0 AND DepTime IS NULL) AS operated_no_deptime,
         count(*) FILTER (WHERE CRSDepTime IS NULL) AS null_crsdeptime,
         count(*) FILTER (WHERE Distance IS NULL) AS null_distance,
         count(*) FILTER (WHERE Tail_Number IS NULL) AS null_tail
  FROM f
)
SELECT 'exact_repeat' AS rule, n - n_full AS n_rows FROM c
UNION ALL SELECT 'redelivered', n_full - n_rec FROM c
UNION ALL SELECT 'bad_clock', bad_clock FROM c
UNION ALL SELECT 'date_mismatch', date_mismatch FROM c
UNION ALL SELECT 'operated_no_deptime', operated_no_deptime FROM c
UNION ALL SELECT 'null_crsdeptime', null_crsdeptime FROM c
UNION ALL SELECT 'null_distance', null_distance FROM c
UNION ALL SELECT 'null_tail', null_tail FROM c
"""

STATION_COVERAGE_SQL = """
WITH f AS (SELECT Origin AS code, count(*) AS flights FROM flight_records GROUP BY Origin),
r AS (SELECT station AS code, count(*) AS reports FROM weather_obs WHERE station IS NOT NULL
      GROUP BY station)
SELECT coalesce(f.code, r.code) AS code, coalesce(flights, 0) AS flights,
       coalesce(reports, 0) AS reports,
       CASE WHEN f.code IS NOT NULL AND r.code IS NOT NULL THEN 'both'
            WHEN f.code IS NOT NULL THEN 'flights_only' ELSE 'reports_only' END AS kind
FROM f FULL OUTER JOIN r ON f.code = r.code
WHERE coalesce(f.code, r.code) IS NOT NULL
"""
