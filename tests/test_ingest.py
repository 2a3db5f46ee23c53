"""Landing, validation, deduplicated stores and feed-health checks."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of
from pyspark.sql import functions as F

from tarmac.plans import ingest, quality
from tarmac.sources import tables


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest.run_flight_ingest, ingest.FLIGHT_INGEST_SQL),
        (ingest.run_weather_ingest, ingest.WEATHER_INGEST_SQL),
        (ingest.run_flight_dedup, ingest.FLIGHT_DEDUP_SQL),
        (ingest.run_weather_dedup, ingest.WEATHER_DEDUP_SQL),
        (ingest.run_weather_archive, ingest.WEATHER_ARCHIVE_SQL),
        (ingest.run_complete_weather, ingest.COMPLETE_WEATHER_SQL),
        (ingest.run_temperature_present, ingest.TEMPERATURE_PRESENT_SQL),
        (quality.run_flight_quality, quality.FLIGHT_QUALITY_SQL),
        (quality.run_station_coverage, quality.STATION_COVERAGE_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_quarantine_complements_valid_rows(spark, odd_root):
    raw = tables.flights(spark, odd_root)
    valid, bad = ingest.validate_flights(raw)
    assert valid.count() + bad.count() == raw.count()
    assert bad.where(F.size("failed_rules") == 0).count() == 0


def test_copies_sum_to_input(spark, odd_root):
    raw = tables.flights(spark, odd_root)
    dedup = ingest.dedup_flights(raw)
    assert dedup.agg(F.sum("copies")).first()[0] == raw.count()


def test_flight_store_merge_equals_one_pass(spark, odd_root, tmp_path):
    raw = tables.flights(spark, odd_root)
    cut = raw.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    early, late = raw.where(F.col("landed_at") <= cut), raw.where(F.col("landed_at") > cut)
    store = str(tmp_path / "flights")
    ingest.merge_flight_landing(spark, early, store, "b1")
    ingest.merge_flight_landing(spark, late, store, "b2")
    # a restart repeats the second landing; nothing may be counted twice
    merged = ingest.merge_flight_landing(spark, late, store, "b2")
    assert rows_of(merged) == rows_of(ingest.dedup_flights(raw))


def test_weather_archive_merge_equals_one_pass(spark, odd_root, tmp_path):
    raw = tables.weather(spark, odd_root)
    cut = raw.agg(F.percentile_approx("landed_at", 0.3)).first()[0]
    archive = str(tmp_path / "archive")
    ingest.merge_weather_landing(spark, raw.where(F.col("landed_at") <= cut), archive, "b1")
    merged = ingest.merge_weather_landing(spark, raw.where(F.col("landed_at") > cut), archive, "b2")
    assert rows_of(merged) == rows_of(ingest.archive_downloads(raw))
    import os
    assert any(d.startswith("station=") for d in os.listdir(archive))


def test_landing_rerun_changes_nothing(spark, small_root, tmp_path):
    valid, bad = ingest.validate_flights(tables.flights(spark, small_root))
    typed, quar = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    ingest.write_landing(valid, bad, typed, quar, "2016-02-04")
    first = rows_of(spark.read.parquet(typed))
    ingest.write_landing(valid, bad, typed, quar, "2016-02-04")
    assert rows_of(spark.read.parquet(typed)) == first


def test_quality_has_all_rules(spark, small_root):
    got = [r.rule for r in quality.run_flight_quality(spark, small_root).collect()]
    assert sorted(got) == sorted(quality.QUALITY_RULES)


def test_weather_quarantine_complements_valid_rows(spark, odd_root):
    raw = tables.weather(spark, odd_root)
    valid, bad = ingest.validate_weather(raw)
    assert valid.count() + bad.count() == raw.count()
    assert ingest.run_weather_quarantine(spark, odd_root).count() == bad.count()
    rules = {r for row in bad.select("failed_rules").collect() for r in row[0]}
    assert rules <= {"missing_station", "bad_time"}
