"""Aircraft rotations, delay chains and regression-extract statistics."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from tarmac.plans import rotations, stats


@pytest.mark.parametrize(
    "job, sql",
    [
        (rotations.run_rotations, rotations.ROTATIONS_SQL),
        (rotations.run_late_aircraft_chains, rotations.LATE_AIRCRAFT_CHAINS_SQL),
        (stats.run_column_profile, stats.COLUMN_PROFILE_SQL),
        (stats.run_label_correlations, stats.LABEL_CORRELATIONS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_correlation_example(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)],
        "x double, Dep_delay double, k double")
    got = {r.column_name: r for r in stats.label_correlations(df).collect()}
    assert got["x"].corr == pytest.approx(1.0)
    assert got["x"].corr_null_zero == pytest.approx(0.529150, abs=1e-6)
    assert got["Dep_delay"].corr == pytest.approx(1.0)
    assert got["k"].corr is None


def test_profile_handles_nan_and_single_values(spark):
    df = spark.createDataFrame([(1.0, float("nan")), (3.0, 2.0), (None, None)], "a double, b double")
    got = {r.column_name: r for r in stats.column_profile(df).collect()}
    assert (got["a"]["count"], got["a"]["mean"], got["a"]["min"], got["a"]["max"]) == (2, 2.0, 1.0, 3.0)
    assert got["b"]["count"] == 1 and got["b"]["stddev"] is None


def test_chain_example(spark):
    cols = ("Tail_Number", "FlightDate", "CRSDepTime", "CRSArrTime", "Origin", "Dest",
            "LateAircraftDelay", "DepDelay", "ArrDelay")
    from tarmac.sources.tables import FLIGHT_SCHEMA
    legs = [
        ("N1", "2018-01-05", 600, 700, "AAA", "BBB", None, 30.0, 40.0),
        ("N1", "2018-01-05", 730, 830, "BBB", "CCC", 20.0, 20.0, 25.0),
        ("N1", "2018-01-05", 900, 1000, "CCC", "DDD", 10.0, 10.0, 5.0),
        ("N1", "2018-01-05", 1100, 1200, "DDD", "EEE", None, 0.0, 0.0),
        ("N1", "2018-01-05", 1300, 1400, "XXX", "YYY", 5.0, 5.0, 0.0),
    ]
    rows = []
    for leg in legs:
        rec = dict.fromkeys(FLIGHT_SCHEMA.names)
        rec.update(zip(cols, leg))
        rec["Flight_Number_Reporting_Airline"] = 1
        rows.append(tuple(rec[n] for n in FLIGHT_SCHEMA.names))
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    got = rotations.late_aircraft_chains(df).collect()
    assert [(r.start_leg, r.Origin, r.legs_hit, r.total_late) for r in got] == [(1, "AAA", 2, 30.0)]
    rot = {r.leg: r for r in rotations.rotations(df).collect()}
    assert rot[1].connected is None and rot[2].connected and rot[5].connected is False
    assert rot[2].turn_minutes == 30 and rot[2].prev_arr_delay == 40.0
    eff = {r.leg: r for r in rotations.propagation_effect(df).collect()}
    assert eff[2].downstream_late == 10.0 and eff[2].downstream_legs == 1
    assert eff[2].inbound_delay == 40.0 and eff[2].slack_minutes == 0
    # Cancelling the first leg would have removed all late-aircraft delay after it.
    assert eff[1].downstream_late == 30.0 and eff[1].downstream_legs == 2
    assert eff[1].inbound_delay == 0.0 and eff[1].slack_minutes is None and not eff[1].delayed_by_inbound


def test_rotation_legs_are_dense(spark, root):
    rot = rotations.run_rotations(spark, root)
    bad = rot.groupBy("Tail_Number", "FlightDate").agg(
        F.max("leg").alias("m"), F.count(F.lit(1)).alias("n")).where("m <> n")
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_propagation_by_airport_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(rotations.run_propagation_by_airport(spark, root), root,
                     rotations.PROPAGATION_BY_AIRPORT_SQL)
