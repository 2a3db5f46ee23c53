"""Results do not depend on the caller's session time zone or ANSI setting."""

from __future__ import annotations

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tarmac.models import scoring
from tarmac.plans import enrichment, features, ingest, reports


@pytest.fixture(scope="module")
def other(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.mark.parametrize(
    "job",
    [
        features.run_feature_table, features.run_departure_timestamps, features.run_day_index_dates,
        enrichment.run_nearest_left, enrichment.run_nearest_utc, ingest.run_weather_ingest,
        reports.run_daily_causes,
    ],
)
def test_same_rows_in_another_session(spark, other, odd_root, job):
    a = job(spark, odd_root)
    b = job(other, odd_root)
    keep = [f.name for f in a.schema.fields if f.dataType.typeName() != "timestamp"]
    assert rows_of(a.select(*keep)) == rows_of(b.select(*keep))


def test_request_inputs_use_the_utc_year(spark, other, root):
    flights = spark.read.parquet(f"{root}/flight_records.parquet")
    requests = spark.read.parquet(f"{root}/delay_requests.parquet")
    a = scoring.request_inputs(requests, flights)
    b = scoring.request_inputs(
        other.read.parquet(f"{root}/delay_requests.parquet"),
        other.read.parquet(f"{root}/flight_records.parquet"),
    )
    assert rows_of(a) == rows_of(b)


def test_wall_clock_gap_ignores_daylight_saving(other):
    import datetime as dt

    from tarmac.functions.clock import seconds_between, wall_clock_at

    df = other.createDataFrame(
        [(dt.datetime(2018, 3, 11, 2, 43), dt.datetime(2018, 3, 15, 14, 51))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(seconds_between("a", "b")).first()[0] == 4 * 86400 + 12 * 3600 + 8 * 60
    t = other.range(1).select(wall_clock_at(F.lit(2018), F.lit(3), F.lit(11), F.lit(243)).alias("t")).first()[0]
    assert t == dt.datetime(2018, 3, 11, 2, 43)
