"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tarmac.plans import enrichment, features, ingest, reports, rotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        features.run_feature_table, features.run_holiday_distance, features.run_departure_timestamps,
        reports.run_delay_heatmap, enrichment.run_nearest_left, enrichment.run_enriched_features,
        ingest.run_flight_ingest, rotations.run_late_aircraft_chains,
    ],
)
def test_no_python_on_the_row_path(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_table_is_one_stage(spark, small_root):
    plan = _plan(features.run_feature_table(spark, small_root))
    assert "Exchange" not in plan and "Join" not in plan


def test_feature_scan_prunes_columns(spark, small_root):
    df = features.run_feature_table(spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_nearest_match_forms_no_pairs(spark, small_root):
    for job in (enrichment.run_nearest_left, enrichment.run_enrichment_inner, enrichment.run_nearest_utc):
        plan = _plan(job(spark, small_root))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_reports_aggregate_partially(spark, small_root):
    plan = _plan(reports.run_delay_heatmap(spark, small_root))
    assert "partial_avg" in plan and "partial_count" in plan


def test_rotations_shuffle_once(spark, small_root):
    plan = _plan(rotations.run_rotations(spark, small_root))
    assert plan.count("Exchange hashpartitioning") == 1
