"""Which months and flights a batch of weather reports can change."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.sources import tables
from tarmac.streaming.jobs import affected_months, changed_departures, read_enrichment, stream_weather_enrichment


def test_only_neighbouring_months_are_affected(spark):
    report = "struct<periodw:timestamp_ntz,weather:struct<tmpf:double>>"
    form = "station string, _month string, at string"

    def ends(rows):
        at = "named_struct('periodw', cast(at as timestamp_ntz), 'weather', named_struct('tmpf', 1d))"
        return spark.createDataFrame(rows, form).selectExpr("station", "_month", f"cast({at} as {report}) as first", f"cast({at} as {report}) as last")

    months = [f"2018-{m:02}" for m in range(1, 10)]
    flown = spark.createDataFrame([(m,) for m in [*months, *months, "none"]], "_month string")
    before = [(s, m, f"{m}-05 00:00:00") for s in ("A", "B") for m in months if m != "2018-05"]
    late = [("A", "2018-05", "2018-05-09 00:00:00")]
    assert affected_months(flown, ends(before), ends(before)) == []
    assert sorted(affected_months(flown, ends(before), ends(before + late))) == ["2018-04", "2018-05", "2018-06"]
    first = [("C", "2018-03", "2018-03-09 00:00:00")]
    assert sorted(affected_months(flown, ends(before), ends(before + first))) == months


def test_only_departures_beside_a_fresh_report_are_matched_again(spark):
    def at(rows, names):
        return spark.createDataFrame(rows, names).withColumn(names[1], F.col(names[1]).cast("timestamp_ntz"))

    hours = ["00:10", "06:10", "12:10", "18:10"]
    flown = at([(s, f"2018-03-05 {h}") for s in "AB" for h in hours] + [("A", None)], ["Origin", "period"])
    known = [("A", "2018-03-05 05:00", False), ("A", "2018-03-05 11:00", True), ("A", "2018-03-05 13:00", False), ("B", "2018-03-05 11:00", False)]

    def changed(rows):
        found = changed_departures(flown, at(rows, ["station", "periodw", "fresh"])).collect()
        return sorted((r.Origin, f"{r.period:%H:%M}") for r in found)

    assert changed(known) == [("A", "06:10"), ("A", "12:10")]
    assert changed([*known, ("B", "2018-03-04 11:00", True)]) == [("A", "06:10"), ("A", "12:10"), ("B", "00:10"), ("B", "06:10")]
    assert changed([(s, t, s == "B") for s, t, _ in known]) == [("B", h) for h in hours]


def test_a_late_report_leaves_other_flights_as_they_are(spark, tmp_path):
    def land(name, schema, rows):
        columns = [f"cast({c.name if c.name in rows[0] else 'null'} as {c.dataType.simpleString()}) as {c.name}" for c in schema]
        spark.createDataFrame(rows).selectExpr(*columns).write.mode("append").parquet(f"{tmp_path}/{name}")

    def matched():
        stream_weather_enrichment(spark, f"{tmp_path}/flights", f"{tmp_path}/reports", f"{tmp_path}/work")
        return {r.DepTime: r.tmpf for r in read_enrichment(spark, f"{tmp_path}/work").collect()}

    day = {"Year": 2018, "Month": 3, "DayofMonth": 5, "Origin": "AAA"}
    land("flights", tables.FLIGHT_SCHEMA, [day | {"DepTime": t} for t in (100, 900, 1700)])
    land("reports", tables.WEATHER_SCHEMA, [{"station": "AAA", "valid": f"2018-03-05 {h}:00", "tmpf": h} for h in ("02", "08", "16")])
    assert matched() == {100: 2.0, 900: 8.0, 1700: 16.0}
    land("reports", tables.WEATHER_SCHEMA, [{"station": "AAA", "valid": "2018-03-05 17:10", "tmpf": "17"}])
    assert matched() == {100: 2.0, 900: 8.0, 1700: 17.0}
    assert spark.read.parquet(f"{tmp_path}/work/result").where("landing_batch = 1").count() == 1
