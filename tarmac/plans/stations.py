"""State directory, station lists and station extracts.

The directory (states with their cities and airport codes) and the station
lists are small, hand-kept inputs. Their two arrays per state are independent
sets and are never paired by position.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.weather import observation_time
from tarmac.operators.joins import dimension
from tarmac.session import table_dir
from tarmac.sources import tables
from tarmac.sources.sinks import replace_stored

# White space stripped from both ends of a station list line.
LINE_BLANKS = " \t\r\n"

# Default UTC date range of a station extract, end exclusive.
EXTRACT_START = date(1990, 1, 1)
EXTRACT_END = date(2019, 9, 1)


def stripped(line) -> Column:
    """Line text without leading or trailing spaces, tabs, carriage returns, line feeds."""
    c = F.col(line) if isinstance(line, str) else line
    return F.btrim(c, F.lit(LINE_BLANKS))


def station_ids(lines: DataFrame) -> DataFrame:
    """One stripped id per line; blank lines give '' and repeats stay."""
    return lines.select(stripped("line").alias("station"))


def listed_stations(lines: DataFrame) -> DataFrame:
    """Distinct non-empty station ids of a station list."""
    return station_ids(lines).where(F.col("station") != "").distinct()


def network_features(networks: DataFrame) -> DataFrame:
    """One row per station feature of every network document, repeats kept."""
    return networks.select("network", F.explode("features").alias("f")).select(
        "network",
        F.col("f.properties.sid").alias("sid"),
        F.col("f.properties.sname").alias("sname"),
        F.col("f.properties.elevation").alias("elevation"),
    )


def station_catalogue(lines: DataFrame, networks: DataFrame, airports: DataFrame) -> DataFrame:
    """Every station id from the list and the network documents, with where it appears."""
    from_list = listed_stations(lines).select(
        "station", F.lit(True).alias("listed"), F.lit(None).cast("string").alias("network")
    )
    from_networks = network_features(networks).where(F.col("sid").isNotNull()).select(
        F.col("sid").alias("station"), F.lit(False).alias("listed"), "network"
    )
    ids = from_list.unionByName(from_networks).groupBy("station").agg(
        F.max("listed").alias("in_list"),
        F.array_sort(F.collect_set("network")).alias("networks"),
    )
    served = dimension(
        airports.where(F.col("station").isNotNull()).select("station").distinct()
        .withColumn("has_airport", F.lit(True))
    )
    return ids.join(served, "station", "left").select(
        "station", "in_list", "networks", F.coalesce("has_airport", F.lit(False)).alias("has_airport")
    )


def state_directory(airports: DataFrame) -> DataFrame:
    """Distinct cities and airport codes of each state, as two sorted lists."""
    return airports.groupBy(F.col("state").alias("_id")).agg(
        F.array_sort(F.collect_set("city")).alias("City"),
        F.array_sort(F.collect_set("code")).alias("Code"),
    )


def airports_in_state(directory: DataFrame, state: str | None = None) -> DataFrame:
    """Airport codes of a state (exact name), ranked by code point; every state when None."""
    rows = directory if state is None else directory.where(F.col("_id") == F.lit(state))
    return rows.select(
        F.col("_id").alias("state"),
        F.posexplode(F.array_sort("Code")).alias("p", "code"),
    ).select("state", "code", (F.col("p") + 1).cast("int").alias("pos"))


def state_list(directory: DataFrame) -> DataFrame:
    """States in menu order: upper-cased text by code point, ties by the text itself.

    The directory is a fixed, hand-kept table of states, so a single ordered
    window over it is bounded.
    """
    order = Window.orderBy(F.upper("_id"), F.col("_id"))
    return directory.select(
        F.col("_id").alias("state"), F.row_number().over(order).cast("int").alias("pos")
    )


def directory_drift(directory: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes missing from the hand-kept directory, and directory codes no airport has.

    States match ignoring letter case, codes exactly.
    """
    listed = directory.select(
        F.upper("_id").alias("state"), F.explode("Code").alias("code")
    ).distinct()
    known = airports.select(F.upper("state").alias("state"), "code").distinct()
    missing = known.join(listed, ["state", "code"], "left_anti").withColumn("issue", F.lit("missing"))
    unknown = listed.join(known, ["state", "code"], "left_anti").withColumn("issue", F.lit("unknown"))
    return missing.unionByName(unknown)


def station_extract(
    weather: DataFrame, lines: DataFrame, start: date = EXTRACT_START, end: date = EXTRACT_END
) -> DataFrame:
    """Reports of listed stations with a readable time in [start, end), all columns unchanged."""
    t = observation_time("valid")
    in_range = (t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz"))
    return weather.where(in_range).join(listed_stations(lines), "station", "left_semi")


def download_gaps(weather: DataFrame, lines: DataFrame, start: date = EXTRACT_START, end: date = EXTRACT_END) -> DataFrame:
    """Unbroken runs of days from ``start`` until before ``end`` without any report of a listed station."""
    listed = listed_stations(lines)
    day = F.to_date(observation_time("valid"))
    covered = weather.select("station", day.alias("day")).where(F.col("day").between(F.lit(start), F.date_sub(F.lit(end), 1))).distinct()
    edges = listed.select("station", F.explode(F.array(F.date_sub(F.lit(start), 1), F.lit(end).cast("date"))).alias("day"))
    days = covered.join(listed, "station", "left_semi").unionByName(edges)
    following = F.lead("day").over(Window.partitionBy("station").orderBy("day"))
    gaps = days.select("station", F.date_add("day", 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"))
    return gaps.where("last_day >= first_day").withColumn("days", F.datediff("last_day", "first_day") + 1)


# Jobs -------------------------------------------------------------------------------


def run_state_directory(spark: SparkSession, root: str) -> DataFrame:
    return state_directory(tables.airports(spark, root))


def run_station_ids(spark: SparkSession, root: str) -> DataFrame:
    return station_ids(tables.read_table(spark, root, tables.STATION_LINES))


def run_network_features(spark: SparkSession, root: str) -> DataFrame:
    return network_features(tables.read_table(spark, root, tables.NETWORKS))


def run_station_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return station_catalogue(
        tables.read_table(spark, root, tables.STATION_LINES),
        tables.read_table(spark, root, tables.NETWORKS),
        tables.airports(spark, root),
    )


def run_airports_in_state(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return airports_in_state(tables.read_table(spark, root, tables.DIRECTORY), state)


def run_state_list(spark: SparkSession, root: str) -> DataFrame:
    return state_list(tables.read_table(spark, root, tables.DIRECTORY))


def run_directory_drift(spark: SparkSession, root: str) -> DataFrame:
    return directory_drift(tables.read_table(spark, root, tables.DIRECTORY), tables.airports(spark, root))


def run_station_extract(
    spark: SparkSession, root: str, start: date = EXTRACT_START, end: date = EXTRACT_END
) -> DataFrame:
    """Replace the stored extract, one folder per station, and return it."""
    extract = station_extract(
        tables.weather(spark, root), tables.read_table(spark, root, tables.STATION_LINES), start, end
    )
    return replace_stored(extract, table_dir(spark, root, "station-extract"), ["station"]).select(*extract.columns)


def run_download_gaps(spark: SparkSession, root: str) -> DataFrame:
    return download_gaps(tables.weather(spark, root), tables.read_table(spark, root, tables.STATION_LINES))


# Reference SQL (DuckDB) -------------------------------------------------------------

_STRIP_SQL = "trim(line, ' ' || chr(9) || chr(13) || chr(10))"

STATE_DIRECTORY_SQL = """
SELECT state AS _id, list_sort(list_distinct(list(city))) AS City,
       list_sort(list_distinct(list(code))) AS Code
FROM airports GROUP BY state
"""

STATION_IDS_SQL = f"SELECT {_STRIP_SQL} AS station FROM station_lines"

NETWORK_FEATURES_SQL = """
SELECT network, f.properties.sid AS sid, f.properties.sname AS sname,
       f.properties.elevation AS elevation
FROM (SELECT network, unnest(features) AS f FROM station_networks)
"""

AIRPORTS_IN_STATE_SQL = """
SELECT _id AS state, code, CAST(row_number() OVER (PARTITION BY _id ORDER BY code) AS INTEGER) AS pos
FROM (SELECT _id, unnest(Code) AS code FROM airport_directory)
"""

STATE_LIST_SQL = """
SELECT _id AS state, CAST(row_number() OVER (ORDER BY upper(_id), _id) AS INTEGER) AS pos
FROM airport_directory
"""

STATION_CATALOGUE_SQL = f"""
WITH l AS (SELECT DISTINCT {_STRIP_SQL} AS station FROM station_lines),
n AS (
  SELECT f.properties.sid AS station, network
  FROM (SELECT network, unnest(features) AS f FROM station_networks)
  WHERE f.properties.sid IS NOT NULL
),
ids AS (
  SELECT station FROM l WHERE station <> '' UNION SELECT station FROM n
)
SELECT ids.station,
       ids.station IN (SELECT station FROM l WHERE station <> '') AS in_list,
       coalesce((SELECT list_sort(list_distinct(list(network))) FROM n WHERE n.station = ids.station),
                []) AS networks,
       ids.station IN (SELECT station FROM airports WHERE station IS NOT NULL) AS has_airport
FROM ids
"""

DIRECTORY_DRIFT_SQL = """
WITH listed AS (SELECT DISTINCT upper(_id) AS state, unnest(Code) AS code FROM airport_directory),
known AS (SELECT DISTINCT upper(state) AS state, code FROM airports)
SELECT state, code, 'missing' AS issue FROM (SELECT * FROM known EXCEPT SELECT * FROM listed)
UNION ALL
SELECT state, code, 'unknown' AS issue FROM (SELECT * FROM listed EXCEPT SELECT * FROM known)
"""

STATION_EXTRACT_SQL = rf"""
WITH l AS (SELECT DISTINCT {_STRIP_SQL} AS station FROM station_lines)
SELECT * FROM weather_obs
WHERE station IN (SELECT station FROM l WHERE station <> '')
  AND regexp_matches(valid, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}$')
  AND TRY_STRPTIME(valid, '%Y-%m-%d %H:%M') >= TIMESTAMP '{EXTRACT_START} 00:00:00'
  AND TRY_STRPTIME(valid, '%Y-%m-%d %H:%M') < TIMESTAMP '{EXTRACT_END} 00:00:00'
"""

DOWNLOAD_GAPS_SQL = rf"""
WITH l AS (SELECT DISTINCT {_STRIP_SQL} AS station FROM station_lines WHERE {_STRIP_SQL} <> ''),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '{EXTRACT_START}', DATE '{EXTRACT_END}', INTERVAL 1 DAY)),
open AS (
  SELECT station, day FROM l, days
  EXCEPT SELECT station, CAST(TRY_STRPTIME(valid, '%Y-%m-%d %H:%M') AS DATE) FROM weather_obs
  WHERE regexp_matches(valid, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}$')
), runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS run FROM open)
SELECT station, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM runs GROUP BY station, run
"""
