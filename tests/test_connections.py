"""Connections, cancellations, weather before departure, download gaps and text types against SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, rows_of

from tarmac.operators.within import observations_within
from tarmac.plans import connections, departure_weather, enrichment, stations, stats

JOBS = [
    (connections.run_missed_connections, connections.MISSED_CONNECTIONS_SQL),
    (connections.run_cancellation_effect, connections.CANCELLATION_EFFECT_SQL),
    (departure_weather.run_departure_weather_history, departure_weather.DEPARTURE_WEATHER_HISTORY_SQL),
    (departure_weather.run_nearest_in_sql, enrichment.NEAREST_TOLERANCE_SQL),
    (stations.run_download_gaps, stations.DOWNLOAD_GAPS_SQL),
    (stats.run_text_types, stats.TEXT_TYPES_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("before, after", [(0, 0), (60, 0), (0, 3600), (500, 700), (-600, 4000)])
def test_spans_against_all_pairs(spark, before, after):
    start = dt.datetime(2017, 12, 31, 23)
    events = [(k, start + dt.timedelta(seconds=97 * i)) for i in range(60) for k in ("a", "b")] + [(None, start), ("a", None)]
    seen = [(k, start + dt.timedelta(seconds=60 * i), i) for i in range(90) for k in ("a", "c")] + [(None, start, 0), ("a", None, 0)]
    got = observations_within(
        spark.createDataFrame(events, "k string, t timestamp_ntz"), spark.createDataFrame(seen, "k string, s timestamp_ntz, n int"),
        ["k"], "t", "s", before, after)
    want = [(k, t, (j, s, n)) for k, t in events for j, s, n in seen if k and k == j and t and s and -before <= (s - t).total_seconds() <= after]
    assert sorted(rows_of(got), key=str) == sorted(want, key=str)
