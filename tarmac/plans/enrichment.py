"""Weather enrichment: attach the nearest-in-time origin weather report to flights.

All variants share :func:`tarmac.operators.nearest.nearest_observation`, which
never forms flight-report pairs. All reports near a departure come from
:func:`tarmac.operators.within.observations_within`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import wall_clock_at
from tarmac.functions.weather import MATCH_FIELDS, code_text, measurement, observation_time
from tarmac.operators.filters import complete_rows, require, without_missing_marker
from tarmac.operators.joins import dimension
from tarmac.operators.nearest import nearest_observation
from tarmac.plans.features import FEATURE_COLUMNS, feature_rows
from tarmac.session import new_work_dir, stored
from tarmac.sources import tables
from tarmac.sources.sinks import write_csv_new

# Flight columns the enrichment job keeps, in output order.
ENRICH_FLIGHT_COLUMNS = [
    "Year", "Month", "DayOfWeek", "DayofMonth", "DepTime", "Origin", "Dest", "CRSElapsedTime",
    "CRSDepTime", "Distance", "DepDelay", "Reporting_Airline", "WheelsOff", "WheelsOn",
]
# Columns that identify a flight in the lookup-style outputs.
FLIGHT_ID_COLUMNS = [
    "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "DepTime",
]

# Default tolerance for the bounded match, in seconds.
DEFAULT_TOLERANCE = 3600


def with_departure(flights: DataFrame) -> DataFrame:
    """Flights with ``period``: the flight date at the actual departure clock."""
    return flights.withColumn("period", wall_clock_at("Year", "Month", "DayofMonth", "DepTime"))


def typed_reports(weather: DataFrame) -> DataFrame:
    """Reports with ``periodw`` parsed and the four matched measurements as doubles."""
    return weather.select(
        "station",
        observation_time("valid").alias("periodw"),
        *[measurement(c).alias(c) for c in MATCH_FIELDS],
    )


def cleaned_reports(weather: DataFrame) -> DataFrame:
    """Reports the enrichment job trusts: no NULL in any column and a temperature present."""
    return typed_reports(without_missing_marker(complete_rows(weather), "tmpf"))


def match_weather(
    flights: DataFrame,
    reports: DataFrame,
    how: str = "left",
    tolerance_seconds: int | None = None,
    key: str = "Origin",
    time: str = "period",
) -> DataFrame:
    """Nearest report whose station equals the flight's ``key``, by ``time``."""
    return nearest_observation(
        flights, reports, key, time, "station", "periodw", MATCH_FIELDS,
        how=how, tolerance_seconds=tolerance_seconds,
    )


def nearest_weather(
    flights: DataFrame, weather: DataFrame, how: str = "left", tolerance_seconds: int | None = None
) -> DataFrame:
    """Every flight (or only matched ones) with its nearest origin report, raw reports."""
    events = with_departure(flights).select(*FLIGHT_ID_COLUMNS, "period")
    return match_weather(events, typed_reports(weather), how, tolerance_seconds)


def enrichment_inner(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Departed flights matched to the nearest cleaned report; unmatched flights dropped."""
    events = with_departure(require(flights, ("DepTime",))).select(*ENRICH_FLIGHT_COLUMNS, "period")
    out = match_weather(events, cleaned_reports(weather), "inner")
    return out.select(
        *ENRICH_FLIGHT_COLUMNS, "period", F.col("Origin").alias("station"), "periodw",
        "time_diff", *MATCH_FIELDS,
    )


def enrichment_left(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Departed flights with the nearest cleaned report's measurements, NULL when none."""
    events = with_departure(require(flights, ("DepTime",))).select(*ENRICH_FLIGHT_COLUMNS, "period")
    out = match_weather(events, cleaned_reports(weather), "left")
    return out.select(*ENRICH_FLIGHT_COLUMNS, "period", *MATCH_FIELDS)


def literal_grain(enriched_inner: DataFrame) -> DataFrame:
    """One nearest-weather row per (Origin, DepTime) across all dates.

    Least gap first, then earliest period, earliest report, smallest
    measurements (NULLs first). A partial aggregation, so a busy airport clock
    is pre-reduced in every task instead of being sorted in one.
    """
    best = F.min(F.struct(
        "time_diff", "period", "periodw", *MATCH_FIELDS, "Reporting_Airline", "Dest"
    )).alias("b")
    return enriched_inner.groupBy("Origin", "DepTime").agg(best).select(
        "Origin", "DepTime", "b.Reporting_Airline", "b.Dest", "b.period", "b.periodw",
        "b.time_diff", *[f"b.{c}" for c in MATCH_FIELDS],
    )


def nearest_weather_utc(flights: DataFrame, weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Nearest report at the airport's own station, matching on UTC departure time.

    Local departure clocks are converted with the airport's time zone; an
    ambiguous local time takes the earlier instant and a skipped one moves
    forward by the gap.
    """
    stations = dimension(airports.select(F.col("code").alias("Origin"), "station", "tz"))
    events = (
        with_departure(flights)
        .select(*FLIGHT_ID_COLUMNS, "period")
        .join(stations, "Origin", "left")
        .withColumn("period_utc", F.convert_timezone(F.col("tz"), F.lit("UTC"), F.col("period")))
        .select(*FLIGHT_ID_COLUMNS, "station", "period", "period_utc")
        .withColumnRenamed("station", "airport_station")
    )
    out = match_weather(events, typed_reports(weather), "left", key="airport_station", time="period_utc")
    return out.select(
        *FLIGHT_ID_COLUMNS, F.col("airport_station").alias("station"), "period", "period_utc",
        "periodw", "time_diff", *MATCH_FIELDS,
    )


def enriched_features(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Feature-table rows with the weather at departure from the nearest cleaned report."""
    needed = [
        "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "DepTime", "DepDelay",
        "Distance", "Reporting_Airline", "Origin", "Dest", "Cancelled",
    ]
    events = with_departure(feature_source(flights).select(*needed))
    out = match_weather(events, cleaned_reports(weather), "left")
    return feature_rows(out, keep=MATCH_FIELDS).select(*FEATURE_COLUMNS, *MATCH_FIELDS)


# Widths of the weather bands of the delay-by-condition report.
WIND_BAND_KNOTS = 10
TEMP_BAND_F = 20


def delay_by_condition(enriched: DataFrame) -> DataFrame:
    """Departure delay by wind band and temperature band at departure.

    Bands are the lower bound of a ``WIND_BAND_KNOTS`` wind range and a
    ``TEMP_BAND_F`` temperature range; flights without a weather match fall in
    the NULL band. ``flights``, ``mean_delay`` and ``share_delayed`` (at least
    15 minutes late) per band pair.
    """
    wind = (F.floor(F.col("sknt") / WIND_BAND_KNOTS) * WIND_BAND_KNOTS).cast("int")
    temp = (F.floor(F.col("tmpf") / TEMP_BAND_F) * TEMP_BAND_F).cast("int")
    return enriched.groupBy(wind.alias("wind_band"), temp.alias("temp_band")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DepDelay").alias("mean_delay"),
        F.avg("Delayed").alias("share_delayed"),
    )


def delay_by_sky_cover(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Departure delay by the sky cover reported nearest to departure at the origin.

    Over feature-table rows; the cover code (CLR, FEW, SCT, BKN, OVC, VV) comes
    from the nearest report that has one ('M' and blanks count as none). Flights
    without such a report fall in the NULL cover. ``flights``, ``mean_delay`` and
    ``share_delayed`` (at least 15 minutes late) per cover.
    """
    needed = [
        "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "DepTime", "DepDelay",
        "Distance", "Reporting_Airline", "Origin", "Dest", "Cancelled",
    ]
    events = with_departure(feature_source(flights).select(*needed))
    covers = weather.select(
        "station", observation_time("valid").alias("periodw"), code_text("skyc1").alias("skyc1")
    ).where(F.col("skyc1").isNotNull() & (F.col("skyc1") != ""))
    matched = nearest_observation(events, covers, "Origin", "period", "station", "periodw", ["skyc1"])
    rows = feature_rows(matched, keep=["skyc1"])
    return rows.groupBy("skyc1").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DepDelay").alias("mean_delay"),
        F.avg("Delayed").alias("share_delayed"),
    )


def feature_source(flights: DataFrame) -> DataFrame:
    """Rows that reach the feature table (operated, delay and schedule present)."""
    return require(flights.where(F.col("Cancelled") == 0), ("DepDelay", "CRSDepTime"))


# Jobs -------------------------------------------------------------------------------


def run_nearest_inner(spark: SparkSession, root: str) -> DataFrame:
    return nearest_weather(tables.flights(spark, root), tables.weather(spark, root), "inner")


def run_nearest_left(spark: SparkSession, root: str) -> DataFrame:
    return nearest_weather(tables.flights(spark, root), tables.weather(spark, root), "left")


def run_nearest_tolerance(
    spark: SparkSession, root: str, tolerance_seconds: int = DEFAULT_TOLERANCE
) -> DataFrame:
    return nearest_weather(
        tables.flights(spark, root), tables.weather(spark, root), "left", tolerance_seconds
    )


def run_nearest_utc(spark: SparkSession, root: str) -> DataFrame:
    return nearest_weather_utc(
        tables.flights(spark, root), tables.weather(spark, root), tables.airports(spark, root)
    )


def run_enrichment_inner(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flights, which are also written as header-less CSV files to a new folder."""
    enriched = stored(enrichment_inner(tables.flights(spark, root), tables.weather(spark, root)), "enriched-flights")
    write_csv_new(enriched, new_work_dir(spark, "enriched-csv"))
    return enriched


def run_enrichment_left(spark: SparkSession, root: str) -> DataFrame:
    return enrichment_left(tables.flights(spark, root), tables.weather(spark, root))


def run_literal_grain(spark: SparkSession, root: str) -> DataFrame:
    return literal_grain(enrichment_inner(tables.flights(spark, root), tables.weather(spark, root)))


def run_enriched_features(spark: SparkSession, root: str) -> DataFrame:
    return enriched_features(tables.flights(spark, root), tables.weather(spark, root))


def run_delay_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return delay_by_condition(run_enriched_features(spark, root))


def run_delay_by_sky_cover(spark: SparkSession, root: str) -> DataFrame:
    return delay_by_sky_cover(tables.flights(spark, root), tables.weather(spark, root))


# Reference SQL (DuckDB): brute force over all same-station pairs, best pair per flight -----

_FLIGHT_DATE_SQL = "TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)"
_PERIOD_SQL = (
    "CASE WHEN DepTime BETWEEN 0 AND 2400 AND DepTime % 100 <= 59 THEN CAST(fd AS TIMESTAMP)"
    " + to_minutes(CAST((DepTime // 100) * 60 + DepTime % 100 AS BIGINT)) END"
)
_PERIODW_SQL = (
    r"CASE WHEN regexp_matches(valid, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$')"
    " THEN TRY_STRPTIME(valid, '%Y-%m-%d %H:%M') END"
)
_MEASURES_SQL = ", ".join(f"TRY_CAST({c} AS DOUBLE) AS {c}" for c in MATCH_FIELDS)
_RANK_SQL = (
    "row_number() OVER (PARTITION BY f.rid ORDER BY time_diff, r.periodw, r.tmpf NULLS FIRST,"
    " r.dwpf NULLS FIRST, r.relh NULLS FIRST, r.sknt NULLS FIRST)"
)
_GAP_SQL = "CAST(abs(epoch(f.period) - epoch(r.periodw)) AS BIGINT)"
_RAW_REPORTS_SQL = f"SELECT station, {_PERIODW_SQL} AS periodw, {_MEASURES_SQL} FROM weather_obs"
_CLEAN_REPORTS_SQL = f"""SELECT station, {_PERIODW_SQL} AS periodw, {_MEASURES_SQL}
  FROM weather_obs WHERE COLUMNS(*) IS NOT NULL AND tmpf <> 'M'"""
_IDS = ", ".join(FLIGHT_ID_COLUMNS)
_ENRICH = ", ".join(ENRICH_FLIGHT_COLUMNS)


def _nearest_sql(flight_cols: str, reports_sql: str, join: str, where: str, select: str) -> str:
    return f"""
WITH f AS (
  SELECT row_number() OVER () AS rid, {flight_cols}, {_PERIOD_SQL} AS period
  FROM (SELECT *, {_FLIGHT_DATE_SQL} AS fd FROM flight_records {where})
), r AS ({reports_sql}),
c AS (
  SELECT f.*, r.station, r.periodw, {_GAP_SQL} AS time_diff, r.tmpf, r.dwpf, r.relh, r.sknt
  FROM f {join} r ON r.station = f.Origin AND r.periodw IS NOT NULL AND f.period IS NOT NULL
  QUALIFY {_RANK_SQL} = 1
)
SELECT {select} FROM c
"""


_MEASURE_LIST = ", ".join(MATCH_FIELDS)

NEAREST_INNER_SQL = _nearest_sql(
    _IDS, _RAW_REPORTS_SQL, "JOIN", "",
    f"{_IDS}, period, periodw, time_diff, {_MEASURE_LIST}",
)
NEAREST_LEFT_SQL = _nearest_sql(
    _IDS, _RAW_REPORTS_SQL, "LEFT JOIN", "",
    f"{_IDS}, period, periodw, time_diff, {_MEASURE_LIST}",
)
NEAREST_TOLERANCE_SQL = _nearest_sql(
    _IDS, _RAW_REPORTS_SQL, "LEFT JOIN", "",
    f"{_IDS}, period, "
    + ", ".join(
        f"CASE WHEN time_diff <= {DEFAULT_TOLERANCE} THEN {c} END AS {c}"
        for c in ["periodw", "time_diff", *MATCH_FIELDS]
    ),
)
ENRICHMENT_INNER_SQL = _nearest_sql(
    _ENRICH, _CLEAN_REPORTS_SQL, "JOIN", "WHERE DepTime IS NOT NULL",
    f"{_ENRICH}, period, station, periodw, time_diff, {_MEASURE_LIST}",
)
ENRICHMENT_LEFT_SQL = _nearest_sql(
    _ENRICH, _CLEAN_REPORTS_SQL, "LEFT JOIN", "WHERE DepTime IS NOT NULL",
    f"{_ENRICH}, period, {_MEASURE_LIST}",
)
LITERAL_GRAIN_SQL = f"""
WITH e AS ({ENRICHMENT_INNER_SQL})
SELECT Origin, DepTime, Reporting_Airline, Dest, period, periodw, time_diff, {_MEASURE_LIST}
FROM e
QUALIFY row_number() OVER (PARTITION BY Origin, DepTime ORDER BY time_diff, period, periodw,
  tmpf NULLS FIRST, dwpf NULLS FIRST, relh NULLS FIRST, sknt NULLS FIRST,
  Reporting_Airline NULLS FIRST, Dest NULLS FIRST) = 1
"""
