"""Delay models: forest, linear model, request scoring, save and reload."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tarmac.models import linear, scoring
from tarmac.sources import tables

SMALL = dict(num_trees=12, max_depth=6)


def test_linear_report(spark, root):
    rep = {r.term: r.value for r in linear.run_linear_report(spark, root).collect()}
    used = linear.fitting_rows(spark.read.parquet(f"{root}/regression_sample.parquet")).count()
    assert rep["train_rows"] + rep["test_rows"] == used
    assert rep["test_r2"] >= 0.15
    assert rep["Dep_time"] > 0
    for p in linear.PREDICTORS + ["intercept", "train_rmse", "train_r2", "test_rmse"]:
        assert p in rep


def test_coefficients_stored_as_one_row(spark, root):
    report = linear.run_linear_report(spark, root)
    url = "jdbc:derby:memory:tarmac_models;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    linear.store_coefficients(report, url, "flight_ml", props)
    back = spark.read.jdbc(url, "flight_ml", properties=props)
    assert back.count() == 1 and len(back.columns) == 9


def test_weather_aware_forest(spark, root):
    both, metrics = scoring.weather_comparison(
        tables.flights(spark, root), tables.weather(spark, root), **SMALL)
    for m in metrics.collect():
        assert m.rmse < m.baseline_rmse, m
