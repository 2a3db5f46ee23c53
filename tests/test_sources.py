"""Raw-file readers and result writers: round trips keep rows and types."""

from __future__ import annotations

import gzip
import json

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tarmac.plans import enrichment, stations
from tarmac.sources import files, sinks, tables


def test_flight_csv_binds_columns_by_name(spark, small_root, tmp_path):
    flights = tables.flights(spark, small_root)
    out = str(tmp_path / "flights_csv")
    # columns written in reverse order: reading must bind them by header name
    flights.select(*reversed(flights.columns)).write.option("header", True).option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(out)
    back = files.read_flights_csv(spark, out)
    assert back.schema == tables.FLIGHT_SCHEMA
    assert rows_of(back) == rows_of(flights)


def test_weather_csv_round_trip(spark, small_root, tmp_path):
    weather = tables.weather(spark, small_root)
    out = str(tmp_path / "weather_csv")
    weather.write.option("header", True).option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option(
        "ignoreTrailingWhiteSpace", False).option("ignoreLeadingWhiteSpace", False).csv(out)
    back = files.read_weather_csv(spark, out)
    assert rows_of(back) == rows_of(weather)


def test_station_list_text(spark, tmp_path):
    # Made-up station list with stray white space and a blank line.
    path = tmp_path / "stations.txt"
    path.write_text(" KJFK\t\nORD\r\n\nORD\n")
    ids = stations.station_ids(files.read_station_list(spark, str(path)))
    assert [r.station for r in ids.collect()] == ["KJFK", "ORD", "", "ORD"]


def test_network_documents(spark, tmp_path):
    folder = tmp_path / "networks"
    folder.mkdir()
    docs = {
        "NY_ASOS": [("JFK", "Kennedy", 4.0), ("LGA", "La Guardia", None)],
        "IL_ASOS": [("ORD", "O'Hare", 205.0), ("ORD", "O'Hare", 205.0), (None, "Unnamed", None)],
    }
    for name, feats in docs.items():
        body = {"type": "FeatureCollection", "features": [
            {"type": "Feature", "properties": {"sid": s, "sname": n, "elevation": e}} for s, n, e in feats]}
        (folder / f"{name}.json").write_text(json.dumps(body))
    got = stations.network_features(files.read_station_networks(spark, str(folder)))
    rows = sorted((r.network, r.sid or "", r.sname) for r in got.collect())
    assert rows == sorted([("NY_ASOS", "JFK", "Kennedy"), ("NY_ASOS", "LGA", "La Guardia"),
                           ("IL_ASOS", "ORD", "O'Hare"), ("IL_ASOS", "ORD", "O'Hare"),
                           ("IL_ASOS", "", "Unnamed")])


def test_airport_directory_json(spark, root, tmp_path):
    directory = tables.read_table(spark, root, tables.DIRECTORY)
    path = tmp_path / "directory.json"
    path.write_text(json.dumps([r.asDict() for r in directory.collect()]))
    back = files.read_airport_directory(spark, str(path))
    assert rows_of(back) == rows_of(directory)


def test_csv_sink_refuses_existing_folder(spark, small_root, tmp_path):
    df = enrichment.run_enrichment_inner(spark, small_root)
    out = str(tmp_path / "enriched")
    sinks.write_csv_new(df, out)
    with pytest.raises(Exception):
        sinks.write_csv_new(df, out)
    assert spark.read.csv(out).count() == df.count()


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_run_is_exactly_once(spark, small_root):
    url = "jdbc:derby:memory:tarmac_sinks;create=true"
    rows = enrichment.run_enrichment_left(spark, small_root).select(
        "Year", "Month", "DayofMonth", "Origin", "DepTime", "tmpf").where(F.col("tmpf").isNotNull())
    n = rows.count()
    sinks.append_run(rows, url, "flight_weather", "run-1", DERBY)
    sinks.append_run(rows, url, "flight_weather", "run-1", DERBY)
    back = spark.read.jdbc(url, "flight_weather", properties=DERBY)
    assert back.count() == n
    sinks.append_run(rows.limit(5), url, "flight_weather", "run-2", DERBY)
    assert spark.read.jdbc(url, "flight_weather", properties=DERBY).count() == n + 5


def test_replace_table(spark, small_root):
    url = "jdbc:derby:memory:tarmac_replace;create=true"
    from tarmac.plans import features
    ft = features.run_feature_table(spark, small_root)
    stored = features.store_feature_table(ft, f"{spark.conf.get('spark.sql.warehouse.dir')}/ft",
                                          url, "flight_data", DERBY).count()
    features.store_feature_table(ft, f"{spark.conf.get('spark.sql.warehouse.dir')}/ft",
                                 url, "flight_data", DERBY)
    back = spark.read.jdbc(url, "flight_data", properties=DERBY)
    assert back.count() == stored == ft.count()


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Year,Origin,Dest\n2018,AAA,BBB\n2018,only\n")
    (tmp_path / "b.csv").write_text('Dest,"Year",Distance,Origin\nDDD,2017,"1,5",CCC\n')
    (tmp_path / "c.csv").write_bytes(gzip.compress(b"Origin,Year\nEEE,2016\n"))
    (tmp_path / "c.csv").rename(tmp_path / "c.csv.gz")
    (tmp_path / "empty.csv").write_text("")
    got = files.read_flights_csv(spark, str(tmp_path))
    assert got.schema == tables.FLIGHT_SCHEMA
    assert sorted((r.Year, r.Origin, r.Dest) for r in got.collect() if r.Dest or r.Year < 2018) == [(2016, "EEE", None), (2017, "CCC", "DDD"), (2018, "AAA", "BBB")]
    broken = files.read_csv_text(spark, str(tmp_path)).where("broken_line is not null").collect()
    assert [(r.broken_line, r.Year, r.Origin) for r in broken] == [("2018,only", "2018", "only")]


def test_extract_gets_the_narrowest_types(spark, tmp_path):
    (tmp_path / "x.csv").write_text("n,d,t,s,none\n1,2.5,2018-01-02 03:04,a,M\nM,3,2018-01-03 00:00,1,\n")
    got = files.read_table_csv(spark, str(tmp_path))
    assert dict(got.dtypes) == {"n": "bigint", "d": "double", "t": "timestamp_ntz", "s": "string", "none": "string"}
    assert {(r.n, r.d, r.t.day, r.s) for r in got.collect()} == {(1, 2.5, 2, "a"), (None, 3.0, 3, "1")}


def test_a_stopped_replacement_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.replace_stored(spark.range(5), path)
    broken = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_stored(broken, path)
    assert sinks.read_stored(spark, path).count() == 5
    assert sinks.replace_stored(spark.range(3), path).count() == sinks.read_stored(spark, path).count() == 3


def test_measurements_and_weekdays_outside_their_range(spark):
    from tarmac.functions.calendar import weekday_label
    from tarmac.functions.weather import measurement
    # Text made up for the test.
    rows = spark.createDataFrame([("1f",), ("2d",), ("Infinity",), ("NaN",), ("M",), (" -3.50",), ("7",)], "t string")
    assert [r[0] for r in rows.select(measurement("t")).collect()] == [None] * 5 + [-3.5, 7.0]
    days = spark.createDataFrame([(0,), (1,), (7,), (8,), (None,)], "d int").select(weekday_label("d")).collect()
    assert [r[0] for r in days] == [None, "Mon", "Sun", None, None]
