"""Dashboard reports compared with their reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, rows_of
from pyspark.sql import functions as F

from tarmac.plans import reports
from tarmac.sources.tables import FLIGHT_SCHEMA


@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.run_delay_heatmap, reports.DELAY_HEATMAP_SQL),
        (reports.run_carrier_breakdown, reports.CARRIER_BREAKDOWN_SQL),
        (reports.run_daily_causes, reports.DAILY_CAUSES_SQL),
        (reports.run_series_bounds, reports.SERIES_BOUNDS_SQL),
        (reports.run_carrier_year_causes, reports.CARRIER_YEAR_CAUSES_SQL),
        (reports.run_airport_delay, reports.AIRPORT_DELAY_SQL),
        (reports.run_compare_airports, reports.COMPARE_AIRPORTS_SQL),
        (reports.run_hourly_profile, reports.HOURLY_PROFILE_SQL),
        (reports.run_flights_in_cell, reports.FLIGHTS_IN_WORST_CELL_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_report_matches_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def _flights(spark, rows):
    """Flight rows with only the given fields set; the rest are NULL."""
    full = []
    for r in rows:
        rec = {name: None for name in FLIGHT_SCHEMA.names}
        rec.update(r)
        full.append(tuple(rec[n] for n in FLIGHT_SCHEMA.names))
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


def test_heatmap_clamps_before_averaging(spark):
    df = _flights(spark, [
        dict(DayOfWeek=1, CRSDepTime=1230, DepDelay=6.0, Cancelled=0.0),
        dict(DayOfWeek=1, CRSDepTime=1230, DepDelay=-1.0, Cancelled=0.0),
        dict(DayOfWeek=1, CRSDepTime=1230, DepDelay=50.0, Cancelled=1.0),
        dict(DayOfWeek=2, CRSDepTime=2400, DepDelay=46.0, Cancelled=0.0),
        dict(DayOfWeek=2, CRSDepTime=None, DepDelay=46.0, Cancelled=0.0),
    ])
    got = {(r.DayOfWeek, r.hour): r for r in reports.delay_heatmap(df).collect()}
    assert set(got) == {(1, 12), (2, 24)}
    assert got[(1, 12)].mean_delay == 3.0 and got[(1, 12)].band == 1
    assert got[(1, 12)].weekday_label == "Mon" and got[(1, 12)].hour_label == "12"
    assert got[(2, 24)].band == 4 and got[(2, 24)].hour_label == "24"


def test_carrier_breakdown_example(spark):
    df = _flights(spark, [
        dict(DayOfWeek=1, CRSDepTime=1230, Reporting_Airline="AA", DepDelay=6.0, Cancelled=0.0),
        dict(DayOfWeek=1, CRSDepTime=1245, Reporting_Airline="DL", DepDelay=-1.0, Cancelled=0.0),
        dict(DayOfWeek=1, CRSDepTime=1259, Reporting_Airline="DL", DepDelay=None, Cancelled=0.0),
    ])
    got = {r.Reporting_Airline: (r.mean_delay, r.flights) for r in reports.carrier_breakdown(df).collect()}
    assert got == {"AA": (6.0, 1), "DL": (0.0, 1)}


def test_nested_heatmap_flattens_back(spark, root):
    heat = reports.run_delay_heatmap(spark, root)
    nested = reports.heatmap_nested(heat)
    hours = [[c.hour for c in r.cells] for r in nested.collect()]
    assert all(h == sorted(h) for h in hours)
    flat = reports.flatten_heatmap(nested).select(
        "DayOfWeek", "hour", "weekday_label", "mean_delay", "flights", "band"
    )
    assert rows_of(flat) == rows_of(heat.drop("hour_label").select(flat.columns))


def _check_quantile(values, q, v, eps=0.01):
    n = len(values)
    assert sum(1 for x in values if x <= v) >= (q - eps) * n
    assert sum(1 for x in values if x < v) <= (q + eps) * n


def test_approx_quantiles_within_rank_error(spark, root):
    got = reports.run_airport_delay_quantiles(spark, root).collect()
    raw = (
        spark.read.parquet(f"{root}/flight_records.parquet")
        .where("Cancelled = 0 AND DepDelay IS NOT NULL")
        .groupBy("Origin").agg(F.collect_list("DepDelay").alias("d")).collect()
    )
    values = {r.Origin: r.d for r in raw}
    assert len(got) == len(values)
    for r in got:
        vals = values[r.Origin]
        assert r.flights == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_quantile(vals, q, v)


def test_heatmap_median_within_rank_error(spark, root):
    got = reports.run_heatmap_median(spark, root).collect()
    raw = (
        spark.read.parquet(f"{root}/flight_records.parquet")
        .where("Cancelled = 0 AND DepDelay IS NOT NULL AND CRSDepTime IS NOT NULL")
        .groupBy("DayOfWeek", F.floor(F.col("CRSDepTime") / 100).cast("int").alias("hour"))
        .agg(F.collect_list(F.greatest(F.col("DepDelay"), F.lit(0.0))).alias("d")).collect()
    )
    values = {(r.DayOfWeek, r.hour): r.d for r in raw}
    assert len(got) == len(values)
    for r in got:
        _check_quantile(values[(r.DayOfWeek, r.hour)], 0.5, r.median_delay)


def test_carrier_year_is_ordered_and_unique(spark, root):
    rows = reports.run_carrier_year_causes(spark, root, 2017, "ED").collect()
    idx = [r.day_index for r in rows]
    assert rows and idx == sorted(idx) and len(idx) == len(set(idx))
    assert all(r.FlightDate.year == 2017 and r.UniqueCarrier == "ED" for r in rows)
    first = rows[0].FlightDate
    assert rows[0].day_index == (first - dt.date(2017, 1, 1)).days + 1 + (first.month > 2)
