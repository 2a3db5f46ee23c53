"""Landing raw files: validation with quarantine, typing, and deduplicated stores.

Deduplicated stores keep one folder per landing batch holding that batch's
collapsed records (record, earliest landing, copies). The stored table is the
regrouping of all batch folders, so:

* merging a landing equals deduplicating everything at once (the grouping is
  associative: earliest landing is a min, copies a sum);
* rerunning a batch after a crash overwrites its own folder, so a restart never
  counts a landing twice;
* :func:`compact_store` folds many batch folders into one when reads grow slow.

Each grouping is a partial aggregation: a record repeated in many files is
collapsed in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tarmac.functions.calendar import safe_date
from tarmac.functions.clock import is_valid_clock
from tarmac.functions.weather import NUMERIC_FIELDS, code_text, measurement, observation_time
from tarmac.operators.filters import complete_rows, without_missing_marker
from tarmac.session import new_work_dir, table_dir
from tarmac.sources import tables
from tarmac.sources.sinks import replace_stored

# Clock columns validated on landing.
CLOCK_COLUMNS = ["CRSDepTime", "DepTime", "WheelsOff", "WheelsOn", "CRSArrTime", "ArrTime"]

# Flight columns stored as whole minutes or 0/1 flags once landed.
LANDED_INT_COLUMNS = [
    "TaxiOut", "TaxiIn", "ArrDelay", "Cancelled", "Diverted", "CRSElapsedTime",
    "ActualElapsedTime", "AirTime", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
]

BATCH_COLUMN = "landing_batch"


def _date_matches() -> Column:
    flight_date = F.col("FlightDate").try_cast("date")
    return F.coalesce(flight_date == safe_date("Year", "Month", "DayofMonth"), F.lit(False))


def flight_rule_checks() -> dict[str, Column]:
    """Named validation rules for a landed flight row; each is True when the row passes."""
    clocks_ok = F.lit(True)
    for c in CLOCK_COLUMNS:
        clocks_ok = clocks_ok & (F.col(c).isNull() | is_valid_clock(c))
    flags_ok = F.coalesce(
        F.col("Cancelled").isin(0, 1) & F.col("Diverted").isin(0, 1), F.lit(False)
    )
    keys_ok = (
        F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
        & F.col("Reporting_Airline").isNotNull()
    )
    return {"date_mismatch": _date_matches(), "bad_clock": clocks_ok, "bad_flag": flags_ok,
            "missing_key": keys_ok}


def _failed(checks: dict[str, Column]) -> Column:
    names = [F.when(~ok, F.lit(name)) for name, ok in checks.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def validate_flights(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantined rows with ``failed_rules``), columns bound by name."""
    flagged = raw.select(*[F.col(c) for c in tables.FLIGHT_COLUMNS]).withColumn(
        "failed_rules", _failed(flight_rule_checks())
    )
    valid = flagged.where(F.size("failed_rules") == 0).select(
        *[
            F.col(c).try_cast("date").alias(c) if c == "FlightDate"
            else F.col(c).try_cast("int").alias(c) if c in LANDED_INT_COLUMNS
            else F.col(c)
            for c in tables.FLIGHT_COLUMNS
        ]
    )
    quarantine = flagged.where(F.size("failed_rules") > 0)
    return valid, quarantine


def validate_weather(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid reports, quarantined reports with ``failed_rules``)."""
    t = observation_time("valid")
    checks = {"missing_station": F.col("station").isNotNull(), "bad_time": t.isNotNull()}
    flagged = raw.select(*[F.col(c) for c in tables.WEATHER_COLUMNS]).withColumn(
        "failed_rules", _failed(checks)
    )
    valid = flagged.where(F.size("failed_rules") == 0).select(
        "station",
        observation_time("valid").alias("obs_time"),
        "lon",
        "lat",
        *[measurement(c).alias(c) for c in NUMERIC_FIELDS if c != "skyl1"],
        code_text("skyc1").alias("skyc1"),
        measurement("skyl1").alias("skyl1"),
        code_text("wxcodes").alias("wxcodes"),
        "metar",
        "landed_at",
    )
    return valid, flagged.where(F.size("failed_rules") > 0)


def write_landing(valid: DataFrame, quarantine: DataFrame, typed_path: str, quarantine_path: str,
                  batch_id: str) -> None:
    """Store one landing's valid and quarantined rows, replacing only that landing's folder.

    Rerunning the same landing rewrites the same folder, so the stored rows
    do not change.
    """
    for df, path in ((valid, typed_path), (quarantine, quarantine_path)):
        (
            df.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )


def collapse_copies(df: DataFrame, key: Sequence[str], landed: str = "landed_at",
                    copies: str | None = "copies") -> DataFrame:
    """One row per distinct ``key`` (NULL equals NULL) with its earliest landing and copy count.

    Input rows may already carry a ``copies`` count (merging stored batches).
    """
    count = F.sum(copies) if copies and copies in df.columns else F.count(F.lit(1))
    aggs = [F.min(landed).alias(landed)]
    if copies:
        aggs.append(count.cast("long").alias(copies))
    return df.groupBy(*key).agg(*aggs)


def dedup_flights(flights: DataFrame) -> DataFrame:
    """Each distinct flight record once, with its earliest landing and number of copies."""
    return collapse_copies(flights, tables.FLIGHT_RECORD_KEY).select(
        *tables.FLIGHT_COLUMNS, "copies"
    )


def archive_downloads(weather: DataFrame) -> DataFrame:
    """Each distinct weather download once, with its earliest landing."""
    return collapse_copies(weather, tables.WEATHER_DOWNLOAD_KEY, copies=None).select(
        *tables.WEATHER_COLUMNS
    )


def reports_per_minute(weather: DataFrame) -> DataFrame:
    """One report per (station, minute): the smallest (tmpf, dwpf, relh, sknt), NULLs first."""
    typed = weather.select(
        "station",
        observation_time("valid").alias("obs_time"),
        F.struct(*[measurement(c).alias(c) for c in ("tmpf", "dwpf", "relh", "sknt")]).alias("m"),
    ).where(F.col("station").isNotNull() & F.col("obs_time").isNotNull())
    return typed.groupBy("station", "obs_time").agg(
        F.min("m").alias("m"), F.count(F.lit(1)).alias("reports")
    ).select("station", "obs_time", "m.*", "reports")


# Deduplicated stores ------------------------------------------------------------------


def merge_into_store(landing: DataFrame, store_path: str, batch_id: str, key: Sequence[str],
                     partition_by: Sequence[str] = (), copies: str | None = "copies") -> None:
    """Merge one landing into a deduplicated store (idempotent per ``batch_id``)."""
    collapsed = collapse_copies(landing, key, copies=copies).withColumn(BATCH_COLUMN, F.lit(batch_id))
    (
        collapsed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(store_path)
    )


def read_store(spark: SparkSession, store_path: str, key: Sequence[str],
               copies: str | None = "copies", schema: T.StructType | None = None) -> DataFrame | None:
    """The deduplicated table: all batch folders regrouped by record identity.

    With ``schema`` (the stored columns, partition columns included) partition
    values keep their declared types instead of being inferred from folder names.
    """
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        stored = reader.parquet(store_path)
    except AnalysisException as error:
        # Only a store that does not exist yet is empty.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return collapse_copies(stored.drop(BATCH_COLUMN), key, copies=copies)


def compact_store(spark: SparkSession, store_path: str, compacted_path: str, key: Sequence[str],
                  partition_by: Sequence[str] = (), copies: str | None = "copies") -> None:
    """Fold every batch folder of a store into one batch written at ``compacted_path``."""
    merged = read_store(spark, store_path, key, copies)
    if merged is not None:
        merge_into_store(merged, compacted_path, "compacted", key, partition_by, copies)


def merge_flight_landing(spark: SparkSession, landing: DataFrame, store_path: str,
                         batch_id: str) -> DataFrame:
    """Upsert a flight landing into the deduplicated flight store and return the table."""
    merge_into_store(landing, store_path, batch_id, tables.FLIGHT_RECORD_KEY)
    return read_store(spark, store_path, tables.FLIGHT_RECORD_KEY).select(
        *tables.FLIGHT_COLUMNS, "copies"
    )


def merge_weather_landing(spark: SparkSession, landing: DataFrame, archive_path: str,
                          batch_id: str) -> DataFrame:
    """Upsert a weather landing into the per-station archive and return the archive."""
    merge_into_store(landing, archive_path, batch_id, tables.WEATHER_DOWNLOAD_KEY,
                     partition_by=("station",), copies=None)
    stored = T.StructType(
        list(tables.WEATHER_SCHEMA.fields) + [T.StructField(BATCH_COLUMN, T.StringType())]
    )
    return read_store(spark, archive_path, tables.WEATHER_DOWNLOAD_KEY, copies=None,
                      schema=stored).select(
        *tables.WEATHER_COLUMNS
    )


# Jobs -------------------------------------------------------------------------------


def run_flight_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store the valid rows and, beside them, the quarantined ones; returns the valid rows."""
    valid, rejected = validate_flights(tables.flights(spark, root))
    replace_stored(rejected, table_dir(spark, root, "flight-quarantine"))
    return replace_stored(valid, table_dir(spark, root, "flight-landed"))


def run_flight_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return validate_flights(tables.flights(spark, root))[1]


def run_weather_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store the valid rows and, beside them, the quarantined ones; returns the valid rows."""
    valid, rejected = validate_weather(tables.weather(spark, root))
    replace_stored(rejected, table_dir(spark, root, "weather-quarantine"))
    return replace_stored(valid, table_dir(spark, root, "weather-landed"))


def run_weather_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return validate_weather(tables.weather(spark, root))[1]


def run_flight_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed flights into a new deduplicated store and return its table."""
    return merge_flight_landing(spark, tables.flights(spark, root), new_work_dir(spark, "flight-store"), "landed")


def run_weather_dedup(spark: SparkSession, root: str) -> DataFrame:
    return reports_per_minute(tables.weather(spark, root))


def run_weather_archive(spark: SparkSession, root: str) -> DataFrame:
    return archive_downloads(tables.weather(spark, root))


def run_complete_weather(spark: SparkSession, root: str) -> DataFrame:
    return complete_rows(tables.weather(spark, root))


def run_temperature_present(spark: SparkSession, root: str) -> DataFrame:
    return without_missing_marker(tables.weather(spark, root), "tmpf")


# Reference SQL (DuckDB) -------------------------------------------------------------

_KEY = ", ".join(tables.FLIGHT_RECORD_KEY)
_WKEY = ", ".join(tables.WEATHER_DOWNLOAD_KEY)
_FLIGHT_DATE_SQL = "TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)"
_CLOCK_OK_SQL = " AND ".join(
    f"({c} IS NULL OR ({c} BETWEEN 0 AND 2400 AND {c} % 100 <= 59))" for c in CLOCK_COLUMNS
)
_PERIODW_SQL = (
    r"CASE WHEN regexp_matches(valid, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$')"
    " THEN TRY_STRPTIME(valid, '%Y-%m-%d %H:%M') END"
)


def _num(c: str) -> str:
    return f"CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END"


def _code(c: str) -> str:
    return f"CASE WHEN trim({c}) <> 'M' THEN trim({c}) END"


FLIGHT_INGEST_SQL = f"""
SELECT {", ".join(
    f"TRY_CAST(FlightDate AS DATE) AS FlightDate" if c == "FlightDate"
    else f"TRY_CAST(trunc({c}) AS INTEGER) AS {c}" if c in LANDED_INT_COLUMNS
    else c
    for c in tables.FLIGHT_COLUMNS)}
FROM flight_records
WHERE coalesce(TRY_CAST(FlightDate AS DATE) = {_FLIGHT_DATE_SQL}, false)
  AND {_CLOCK_OK_SQL}
  AND coalesce(Cancelled IN (0, 1) AND Diverted IN (0, 1), false)
  AND Origin IS NOT NULL AND Dest IS NOT NULL AND Reporting_Airline IS NOT NULL
"""

WEATHER_INGEST_SQL = f"""
SELECT station, {_PERIODW_SQL} AS obs_time, lon, lat,
       {", ".join(f"{_num(c)} AS {c}" for c in NUMERIC_FIELDS if c != "skyl1")},
       {_code("skyc1")} AS skyc1, {_num("skyl1")} AS skyl1, {_code("wxcodes")} AS wxcodes,
       metar, landed_at
FROM weather_obs
WHERE station IS NOT NULL AND {_PERIODW_SQL} IS NOT NULL
"""

FLIGHT_DEDUP_SQL = f"""
SELECT {_KEY}, min(landed_at) AS landed_at, count(*) AS copies
FROM flight_records GROUP BY ALL
"""

WEATHER_ARCHIVE_SQL = f"""
SELECT {_WKEY}, min(landed_at) AS landed_at FROM weather_obs GROUP BY ALL
"""

WEATHER_DEDUP_SQL = f"""
WITH t AS (
  SELECT station, {_PERIODW_SQL} AS obs_time, {_num("tmpf")} AS tmpf, {_num("dwpf")} AS dwpf,
         {_num("relh")} AS relh, {_num("sknt")} AS sknt
  FROM weather_obs
)
SELECT station, obs_time, tmpf, dwpf, relh, sknt, reports FROM (
  SELECT *, count(*) OVER (PARTITION BY station, obs_time) AS reports,
         row_number() OVER (PARTITION BY station, obs_time ORDER BY tmpf NULLS FIRST,
           dwpf NULLS FIRST, relh NULLS FIRST, sknt NULLS FIRST) AS rn
  FROM t WHERE station IS NOT NULL AND obs_time IS NOT NULL
) WHERE rn = 1
"""

COMPLETE_WEATHER_SQL = "SELECT * FROM weather_obs WHERE COLUMNS(*) IS NOT NULL"

TEMPERATURE_PRESENT_SQL = "SELECT * FROM weather_obs WHERE tmpf <> 'M'"
