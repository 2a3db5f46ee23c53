"""Readers for raw files as they arrive: flight and weather CSV, station lists, JSON.

Raw CSV is read as text and cast by column name afterwards, so a column is
bound by its header and never by its position, no pass is spent inferring
types, and a malformed value becomes NULL instead of failing the load.
"""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans.stats import narrowest_types
from tarmac.sources.tables import FLIGHT_SCHEMA, WEATHER_SCHEMA

DIRECTORY_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("City", T.ArrayType(T.StringType())),
    T.StructField("Code", T.ArrayType(T.StringType())),
])

NETWORK_SCHEMA = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([
            T.StructField("sid", T.StringType()),
            T.StructField("sname", T.StringType()),
            T.StructField("elevation", T.DoubleType()),
        ])),
    ]))),
])


def _typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` taken from ``raw`` by name and cast without failing."""
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (T.IntegerType, T.LongType)):
            # '834.00' and '834' both read as 834; fractions are truncated.
            c = c.try_cast("double").try_cast(field.dataType)
        else:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


#: Column with the whole text of lines that have more or fewer fields than their header.
BROKEN_LINE = "broken_line"


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a file, which may be compressed."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), ()))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with headers, every column as text, empty fields as NULL.

    Files may name different columns or order them differently: each is read by its own header, and a
    column that a file lacks is NULL. :data:`BROKEN_LINE` keeps lines that don't fit their header. The
    first line of every file is read beforehand.
    """
    by_header = defaultdict(list)
    for file in spark.read.text(path).inputFiles():
        by_header[_header(spark, file)].append(file)
    out = None
    for header, group in by_header.items():
        if not header:
            continue
        fields = [T.StructField(name, T.StringType()) for name in (*header, BROKEN_LINE)]
        rows = (
            spark.read.schema(T.StructType(fields)).option("header", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", BROKEN_LINE)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(group)
        )
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return spark.createDataFrame([], f"{BROKEN_LINE} string") if out is None else out


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw flight CSV (a file or a folder of monthly files) as typed flight records."""
    return _typed(read_csv_text(spark, path), FLIGHT_SCHEMA)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw weather CSV downloads; measurements stay text ('M' marks missing)."""
    return _typed(read_csv_text(spark, path), WEATHER_SCHEMA)


def read_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV extract, each column with the narrowest type that fits all its values; 'M' counts as missing."""
    text = read_csv_text(spark, path).drop(BROKEN_LINE)
    if not text.columns:
        return text
    types = {row.column_name: row.narrowest or "string" for row in narrowest_types(text).collect()}
    casts = {"timestamp": "timestamp_ntz"}
    return text.select(*(F.col(c).try_cast(casts.get(types[c], types[c])).alias(c) for c in text.columns))


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """A station list text file: one row per line in ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_station_networks(spark: SparkSession, path: str) -> DataFrame:
    """Network documents (one JSON document per file); the network id defaults to the file name."""
    docs = spark.read.schema(NETWORK_SCHEMA).option("multiLine", True).json(path)
    name = F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.[^./]*)?$", 1)
    return docs.withColumn("network", F.coalesce(F.col("network"), name))


def read_airport_directory(spark: SparkSession, path: str) -> DataFrame:
    """The state directory: a JSON array of {_id, City[], Code[]} objects."""
    return spark.read.schema(DIRECTORY_SCHEMA).option("multiLine", True).json(path)
