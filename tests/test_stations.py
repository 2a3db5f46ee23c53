"""Directory, station list and station extract jobs."""

from __future__ import annotations

import re

import pytest
from conftest import assert_same_rows, rows_of

from tarmac.plans import stations
from tarmac.sources import tables


@pytest.mark.parametrize(
    "job, sql",
    [
        (stations.run_state_directory, stations.STATE_DIRECTORY_SQL),
        (stations.run_station_ids, stations.STATION_IDS_SQL),
        (stations.run_network_features, stations.NETWORK_FEATURES_SQL),
        (stations.run_airports_in_state, stations.AIRPORTS_IN_STATE_SQL),
        (stations.run_state_list, stations.STATE_LIST_SQL),
        (stations.run_station_catalogue, stations.STATION_CATALOGUE_SQL),
        (stations.run_directory_drift, stations.DIRECTORY_DRIFT_SQL),
        (stations.run_station_extract, stations.STATION_EXTRACT_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_station_lines_are_stripped(spark):
    # Made-up list lines with stray white space, blank lines and a repeat.
    lines = spark.createDataFrame([(" KJFK\t",), ("\r\n",), ("ORD",), ("ORD\r",), ("a b",)], "line string")
    assert [r.station for r in stations.station_ids(lines).collect()] == ["KJFK", "", "ORD", "ORD", "a b"]
    assert sorted(r.station for r in stations.listed_stations(lines).collect()) == ["KJFK", "ORD", "a b"]


def test_state_list_is_case_insensitive(spark):
    directory = spark.createDataFrame([("beta", [], []), ("Alpha", [], []), ("alpha", [], [])],
                                      "_id string, City array<string>, Code array<string>")
    got = [(r.state, r.pos) for r in stations.state_list(directory).orderBy("pos").collect()]
    assert got == [("Alpha", 1), ("alpha", 2), ("beta", 3)]


def test_airports_in_one_state(spark, root):
    directory = spark.read.parquet(f"{root}/airport_directory.parquet")
    name = directory.first()["_id"]
    got = stations.airports_in_state(directory, name).collect()
    codes = sorted(directory.where(directory._id == name).first()["Code"])
    assert [r.code for r in sorted(got, key=lambda r: r.pos)] == codes
    assert stations.airports_in_state(directory, "No Such State").count() == 0


def test_extract_has_one_folder_per_station(spark, root):
    want = stations.station_extract(tables.weather(spark, root), tables.read_table(spark, root, tables.STATION_LINES))
    for _ in range(2):
        extract = stations.run_station_extract(spark, root)
        assert rows_of(extract) == rows_of(want)
    folders = {re.search("station=([^/]*)", f)[1] for f in extract.inputFiles()}
    assert len(folders) == extract.select("station").distinct().count()
