"""Row filters and casts applied before the analyses.

All are narrow transformations (no shuffle) that Spark pushes into the Parquet
scan where it can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_hour
from tarmac.functions.weather import MISSING

# Fields the feature table needs on every row.
FEATURE_REQUIRED = ("DepDelay", "CRSDepTime")

# Raw flight columns cast to whole minutes or 0/1 flags by the feature job.
INT_CASTS = [
    "Year", "TaxiOut", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled", "Diverted",
    "CRSElapsedTime", "ActualElapsedTime", "AirTime", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
# Raw flight columns the feature job reads as doubles.
DOUBLE_CASTS = ["Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "DepTime", "DepDelay", "Distance"]
# Text columns kept as they are.
TEXT_COLUMNS = ["Reporting_Airline", "Origin", "Dest"]


def operated(flights: DataFrame) -> DataFrame:
    """Flights that were not cancelled (Cancelled = 0); a NULL flag is dropped, diversions stay."""
    return flights.where(F.col("Cancelled") == 0)


def require(df: DataFrame, columns: Sequence[str] = FEATURE_REQUIRED) -> DataFrame:
    """Rows in which every listed column is non-NULL; other NULLs do not matter."""
    return df.dropna(how="any", subset=list(columns))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column, used or not."""
    return df.dropna(how="any")


def without_missing_marker(df: DataFrame, column: str = "tmpf", marker: str = MISSING) -> DataFrame:
    """Rows whose ``column`` is present and not exactly the missing marker."""
    return df.where(F.col(column) != F.lit(marker))


def in_heatmap_cell(flights: DataFrame, weekday: int, hour: int) -> DataFrame:
    """Operated flights of one weekday (1 = Monday) and scheduled departure hour."""
    return operated(flights).where(
        (F.col("DayOfWeek") == weekday) & (clock_hour("CRSDepTime") == hour)
    )


def cast_flight_columns(flights: DataFrame) -> DataFrame:
    """The raw columns the feature job uses, cast by name.

    Whole-minute columns are truncated toward zero; a value that cannot be
    represented becomes NULL instead of failing the job.
    """
    return flights.select(
        *[F.col(c).try_cast("int").alias(c) for c in INT_CASTS[:1]],
        *[F.col(c).try_cast("double").alias(c) for c in DOUBLE_CASTS],
        *[F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS],
        *[F.col(c).try_cast("int").alias(c) for c in INT_CASTS[1:]],
    )
