"""Readers for the landed tables.

Every table lives as Parquet under one root folder, one dataset per table name.
Reading Parquet lets Spark push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHTS = "flight_records"
WEATHER = "weather_obs"
REQUESTS = "delay_requests"
REGRESSION = "regression_sample"
AIRPORTS = "airports"
DIRECTORY = "airport_directory"
NETWORKS = "station_networks"
STATION_LINES = "station_lines"

# Columns of a landed flight record; every one except landed_at identifies the record.
FLIGHT_COLUMNS = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate", "Reporting_Airline",
    "Tail_Number", "Flight_Number_Reporting_Airline", "OriginAirportID", "Origin",
    "OriginCityName", "DestAirportID", "Dest", "DestCityName", "CRSDepTime", "DepTime",
    "DepDelay", "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn", "CRSArrTime", "ArrTime",
    "ArrDelay", "Cancelled", "CancellationCode", "Diverted", "CRSElapsedTime",
    "ActualElapsedTime", "AirTime", "Distance", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay", "landed_at",
]
FLIGHT_RECORD_KEY = [c for c in FLIGHT_COLUMNS if c != "landed_at"]

# Columns of a landed weather report; every one except landed_at identifies the download.
WEATHER_COLUMNS = [
    "station", "valid", "lon", "lat", "tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "alti",
    "vsby", "gust", "skyc1", "skyl1", "wxcodes", "metar", "landed_at",
]
WEATHER_DOWNLOAD_KEY = [c for c in WEATHER_COLUMNS if c != "landed_at"]

# The five cause-of-delay columns, in chart order.
CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

_INT = T.IntegerType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in [
            ("Year", _INT), ("Quarter", _INT), ("Month", _INT), ("DayofMonth", _INT),
            ("DayOfWeek", _INT), ("FlightDate", _STRING), ("Reporting_Airline", _STRING),
            ("Tail_Number", _STRING), ("Flight_Number_Reporting_Airline", _INT),
            ("OriginAirportID", _LONG), ("Origin", _STRING), ("OriginCityName", _STRING),
            ("DestAirportID", _LONG), ("Dest", _STRING), ("DestCityName", _STRING),
            ("CRSDepTime", _INT), ("DepTime", _INT), ("DepDelay", _DOUBLE), ("TaxiOut", _DOUBLE),
            ("WheelsOff", _INT), ("WheelsOn", _INT), ("TaxiIn", _DOUBLE), ("CRSArrTime", _INT),
            ("ArrTime", _INT), ("ArrDelay", _DOUBLE), ("Cancelled", _DOUBLE),
            ("CancellationCode", _STRING), ("Diverted", _DOUBLE), ("CRSElapsedTime", _DOUBLE),
            ("ActualElapsedTime", _DOUBLE), ("AirTime", _DOUBLE), ("Distance", _DOUBLE),
            ("CarrierDelay", _DOUBLE), ("WeatherDelay", _DOUBLE), ("NASDelay", _DOUBLE),
            ("SecurityDelay", _DOUBLE), ("LateAircraftDelay", _DOUBLE),
            ("landed_at", T.TimestampType()),
        ]
    ]
)

WEATHER_SCHEMA = T.StructType(
    [T.StructField("station", _STRING), T.StructField("valid", _STRING),
     T.StructField("lon", _DOUBLE), T.StructField("lat", _DOUBLE)]
    + [T.StructField(c, _STRING) for c in WEATHER_COLUMNS[4:-1]]
    + [T.StructField("landed_at", T.TimestampType())]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table."""
    return spark.read.parquet(table_path(root, name))


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLIGHTS)


def weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WEATHER)


def airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AIRPORTS)
