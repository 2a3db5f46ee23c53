"""Feature table and flight-level derivations."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from tarmac.functions import (
    date_from_day_index,
    holiday_distance,
    leap_day_index,
    pad_clock,
    wall_clock_at,
)
from tarmac.plans import features


@pytest.mark.parametrize(
    "job, sql",
    [
        (features.run_feature_table, features.FEATURE_TABLE_SQL),
        (features.run_holiday_distance, features.HOLIDAY_DISTANCE_SQL),
        (features.run_row_counts, features.ROW_COUNTS_SQL),
        (features.run_column_casts, features.COLUMN_CASTS_SQL),
        (features.run_required_fields, features.REQUIRED_FIELDS_SQL),
        (features.run_operated, features.OPERATED_SQL),
        (features.run_departure_timestamps, features.DEPARTURE_TIMESTAMPS_SQL),
        (features.run_day_index_dates, features.DAY_INDEX_DATES_SQL),
        (features.run_category_index, features.CATEGORY_INDEX_SQL),
        (features.run_route_distances, features.ROUTE_DISTANCES_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


# Holidays 2016-2018 by the calendar rules: New Year, third Monday of January, Easter,
# last Monday of May, 4 July, first Monday of September, second Monday of October,
# 11 November, fourth Thursday of November, Christmas.
HOLIDAYS = {
    2016: ["2016-01-01", "2016-01-18", "2016-03-27", "2016-05-30", "2016-07-04",
           "2016-09-05", "2016-10-10", "2016-11-11", "2016-11-24", "2016-12-25"],
    2017: ["2017-01-01", "2017-01-16", "2017-04-16", "2017-05-29", "2017-07-04",
           "2017-09-04", "2017-10-09", "2017-11-11", "2017-11-23", "2017-12-25"],
    2018: ["2018-01-01", "2018-01-15", "2018-04-01", "2018-05-28", "2018-07-04",
           "2018-09-03", "2018-10-08", "2018-11-11", "2018-11-22", "2018-12-25"],
}


def test_holiday_distance_brute_force(spark):
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=i) for i in range(366 + 365 + 365)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.h for r in df.select("d", holiday_distance("d").alias("h")).collect()}
    for d in days:
        hol = [dt.date.fromisoformat(x) for x in HOLIDAYS[d.year]]
        assert got[d] == float(min(abs((d - h).days) for h in hol)), d


def test_holiday_examples(spark):
    cases = {"2018-01-01": 0.0, "2018-01-08": 7.0, "2018-02-22": 38.0, "2018-07-05": 1.0,
             "2016-03-27": 0.0, "2018-12-31": 6.0}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select(
        "s", holiday_distance(F.to_date("s")).alias("h"))
    assert {r.s: r.h for r in df.collect()} == cases


def test_clock_and_timestamps(spark):
    df = spark.createDataFrame(
        [(2018, 1, 5, 834), (2018, 12, 31, 2400), (2018, 2, 30, 900), (2018, 1, 5, 875),
         (2018, 1, 5, 1), (2018, 1, 5, None), (2018, 1, 5, 2401)],
        "y int, m int, d int, c int",
    ).select("c", pad_clock("c").alias("p"), wall_clock_at("y", "m", "d", "c").alias("t"))
    got = [(r.c, r.p, r.t) for r in df.collect()]
    assert got == [
        (834, "0834", dt.datetime(2018, 1, 5, 8, 34)),
        (2400, "2400", dt.datetime(2019, 1, 1, 0, 0)),
        (900, "0900", None),
        (875, "0875", None),
        (1, "0001", dt.datetime(2018, 1, 5, 0, 1)),
        (None, None, None),
        (2401, "2401", None),
    ]


def test_day_index_round_trip(spark):
    df = spark.createDataFrame(
        [("2017-02-28",), ("2017-03-01",), ("2016-03-01",), ("2017-12-31",), ("2016-02-29",)], "s string"
    ).select("s", leap_day_index(F.to_date("s")).alias("i"))
    assert {r.s: r.i for r in df.collect()} == {
        "2017-02-28": 59, "2017-03-01": 61, "2016-03-01": 61, "2017-12-31": 366, "2016-02-29": 60}
    back = spark.createDataFrame([(2017, 61), (2016, 60), (2017, 60)], "y int, i int").select(
        date_from_day_index("y", "i").alias("b"))
    assert [r.b for r in back.collect()] == [dt.date(2017, 3, 1), dt.date(2016, 2, 29), None]


def test_day_index_dates_law(spark, root):
    rows = features.run_day_index_dates(spark, root).collect()
    assert rows and all(r.back == r.FlightDate for r in rows)


def test_category_index_ties_sort_as_text(spark):
    df = spark.createDataFrame(
        [(2.0, "a"), (10.0, "a"), (1.0, "b")], "Month double, Origin string")
    got = features.category_index(df, ["Month"]).orderBy("idx").collect()
    assert [(r.category, r.idx) for r in got] == [("1.0", 0), ("10.0", 1), ("2.0", 2)]


def test_split_is_repeatable_and_near_seventy(spark):
    root = __import__("conftest").data_root("sf0.1")
    a = features.run_split(spark, root)
    b = features.run_split(spark, root).repartition(7)
    ca = a.groupBy("is_train").count().collect()
    cb = b.groupBy("is_train").count().collect()
    assert sorted(ca) == sorted(cb)
    n = sum(r["count"] for r in ca)
    share = [r["count"] for r in ca if r.is_train][0] / n
    assert n >= 100_000 and abs(share - 0.7) <= 0.01
    # identical rows fall on the same side
    sides = a.groupBy(*features.FEATURE_COLUMNS).agg(F.count_distinct("is_train").alias("k"))
    assert sides.where("k > 1").count() == 0
