"""Carrier ranking, aftermath of bad days and root causes of spreading delay."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from tarmac.plans import reliability, rotations
from tarmac.sources import tables

JOBS = [
    (reliability.disruption_aftermath, reliability.DISRUPTION_AFTERMATH_SQL),
    (reliability.route_carrier_ranking, reliability.ROUTE_CARRIER_RANKING_SQL),
    (rotations.ripple_root_causes, rotations.RIPPLE_ROOT_CAUSES_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    flights = tables.flights(spark, root)
    # Delivering every flight twice changes nothing.
    assert_same_rows(job(flights.union(flights)), root, sql)


def flights_of(spark, rows: list[dict]):
    """Made-up flights; columns not given are null."""
    names = tables.FLIGHT_SCHEMA.names
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], tables.FLIGHT_SCHEMA)


def test_root_of_a_spread(spark):
    day = {"Tail_Number": "N1", "FlightDate": "2018-01-05"}
    rows = [
        {"CRSDepTime": 600, "Origin": "AAA", "Dest": "BBB", "NASDelay": 20.0, "CarrierDelay": 20.0, "WeatherDelay": 5.0},
        {"CRSDepTime": 800, "Origin": "BBB", "Dest": "CCC", "LateAircraftDelay": 30.0},
        {"CRSDepTime": 1000, "Origin": "CCC", "Dest": "DDD", "LateAircraftDelay": 10.0},
        {"CRSDepTime": 1200, "Origin": "DDD", "Dest": "EEE"},
        {"CRSDepTime": 1400, "Origin": "EEE", "Dest": "FFF", "LateAircraftDelay": 7.0},
        {"CRSDepTime": 1600, "Origin": "XXX", "Dest": "YYY", "LateAircraftDelay": 9.0},
    ]
    got = rotations.ripple_root_causes(flights_of(spark, [day | row for row in rows])).collect()
    assert sorted(map(tuple, got)) == [("AAA", "carrier", 1, 2, 40.0), ("DDD", "none", 1, 1, 7.0)]


def test_month_end_and_bands(spark):
    rows = [
        {"Origin": "AAA", "FlightDate": date, "Flight_Number_Reporting_Airline": i, "DepDelay": delay}
        for date, delays in {"2018-01-31": [20.0, None], "2018-02-01": [0.0], "2018-02-03": [15.0]}.items()
        for i, delay in enumerate(delays)
    ]
    got = reliability.disruption_aftermath(flights_of(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(0, 2, 1, 1, 1, 1.0), (5, 1, 1, 1, 0, 0.0), (5, 3, 1, 1, 1, 1.0)]
