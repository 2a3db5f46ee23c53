"""Nearest-in-time weather matching against brute force and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from tarmac.operators.nearest import nearest_observation
from tarmac.plans import enrichment


@pytest.mark.parametrize(
    "job, sql",
    [
        (enrichment.run_nearest_inner, enrichment.NEAREST_INNER_SQL),
        (enrichment.run_nearest_left, enrichment.NEAREST_LEFT_SQL),
        (enrichment.run_nearest_tolerance, enrichment.NEAREST_TOLERANCE_SQL),
        (enrichment.run_enrichment_inner, enrichment.ENRICHMENT_INNER_SQL),
        (enrichment.run_enrichment_left, enrichment.ENRICHMENT_LEFT_SQL),
        (enrichment.run_literal_grain, enrichment.LITERAL_GRAIN_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_brute_force(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def _hand_case(spark):
    reports = spark.createDataFrame(
        [("AAA", dt.datetime(2018, 1, 5, 8, 0), 30.0), ("AAA", dt.datetime(2018, 1, 5, 9, 0), 31.0),
         ("AAA", dt.datetime(2018, 1, 5, 9, 0), 32.0), ("AAA", dt.datetime(2018, 1, 6, 8, 20), 33.0)],
        "station string, periodw timestamp_ntz, tmpf double",
    )
    flights = spark.createDataFrame(
        [(1, "AAA", dt.datetime(2018, 1, 5, 8, 20)), (2, "AAA", dt.datetime(2018, 1, 5, 8, 30)),
         (3, "AAA", dt.datetime(2018, 1, 5, 9, 0)), (4, "AAA", dt.datetime(2018, 1, 6, 8, 20)),
         (5, "AAA", dt.datetime(2018, 1, 5, 7, 0)), (6, "BBB", dt.datetime(2018, 1, 5, 8, 0)),
         (7, "AAA", None)],
        "flight int, Origin string, period timestamp_ntz",
    )
    return flights, reports


@pytest.mark.parametrize("bucket", [60, 3600, 86400 * 7])
def test_hand_cases(spark, bucket):
    flights, reports = _hand_case(spark)
    out = nearest_observation(flights, reports, "Origin", "period", "station", "periodw", ["tmpf"],
                              bucket_seconds=bucket)
    got = {r.flight: (r.tmpf, r.time_diff) for r in out.collect()}
    assert got == {1: (30.0, 1200), 2: (30.0, 1800), 3: (31.0, 0), 4: (33.0, 0), 5: (30.0, 3600),
                   6: (None, None), 7: (None, None)}
    inner = nearest_observation(flights, reports, "Origin", "period", "station", "periodw", ["tmpf"],
                                how="inner", bucket_seconds=bucket)
    assert sorted(r.flight for r in inner.collect()) == [1, 2, 3, 4, 5]


def test_tolerance_unbounded_equals_left(spark, root):
    a = enrichment.run_nearest_tolerance(spark, root, tolerance_seconds=10**12)
    b = enrichment.run_nearest_left(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_left_keeps_every_flight(spark, odd_root):
    n = spark.read.parquet(f"{odd_root}/flight_records.parquet").count()
    assert enrichment.run_nearest_left(spark, odd_root).count() == n


def test_plan_has_no_pair_join(spark, root):
    plan = enrichment.run_nearest_left(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_utc_matching(spark):
    flights = spark.createDataFrame(
        [("2018-11-04", "AA", 1, "JFK", 130, 2018, 11, 4)],
        "FlightDate string, Reporting_Airline string, Flight_Number_Reporting_Airline int, "
        "Origin string, DepTime int, Year int, Month int, DayofMonth int",
    )
    airports = spark.createDataFrame([("JFK", "KJFK", "America/New_York")], "code string, station string, tz string")
    weather = spark.createDataFrame(
        [("KJFK", "2018-11-04 05:51", "50.00", "40.00", "60.00", "5.00"),
         ("KJFK", "2018-11-04 06:51", "51.00", "40.00", "60.00", "5.00")],
        "station string, valid string, tmpf string, dwpf string, relh string, sknt string",
    )
    r = enrichment.nearest_weather_utc(flights, weather, airports).collect()[0]
    assert r.station == "KJFK" and r.period_utc == dt.datetime(2018, 11, 4, 5, 30)
    assert r.tmpf == 50.0 and r.time_diff == 21 * 60


def test_delay_by_condition_partitions_enriched_rows(spark, small_root):
    import math

    enriched = enrichment.run_enriched_features(spark, small_root).collect()
    got = enrichment.delay_by_condition(spark.createDataFrame(enriched)).collect()
    assert sum(r.flights for r in got) == len(enriched)
    groups = {}
    for r in enriched:
        key = (None if r.sknt is None else int(math.floor(r.sknt / 10) * 10),
               None if r.tmpf is None else int(math.floor(r.tmpf / 20) * 20))
        groups.setdefault(key, []).append(r.DepDelay)
    for r in got:
        vals = groups[(r.wind_band, r.temp_band)]
        assert r.flights == len(vals)
        assert r.mean_delay == pytest.approx(sum(vals) / len(vals))


def test_sky_cover_delay_covers_every_feature_row(spark, small_root):
    from tarmac.plans import features

    got = enrichment.run_delay_by_sky_cover(spark, small_root).collect()
    assert sum(r.flights for r in got) == features.run_feature_table(spark, small_root).count()
    covers = {r.skyc1 for r in got}
    assert covers - {None} and "M" not in covers and "" not in covers
    assert all(0.0 <= r.share_delayed <= 1.0 for r in got)
