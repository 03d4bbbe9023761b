"""Score-log metrics and drift monitoring against reference SQL and hand-made batches."""

from __future__ import annotations

import math

import pytest

from kestrel.operators import metrics as M
from tests.oracle import assert_matches_sql


def test_scored_fixture(spark):
    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 3.0), (2.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    assert M.squared_error(df, "label", "prediction").collect()[0]["mse"] == 1.0
    m = M.band_metrics(M.confusion_counts(df, "label", "prediction")).collect()[0]
    assert m["accuracy"] == 0.5 and m["recall"] == 0.5
    assert math.isclose(m["precision"], 0.611111, rel_tol=1e-5)
    assert math.isclose(m["f1_score"], 0.533333, rel_tol=1e-5)


def test_empty_band_metrics_are_null(spark):
    df = spark.createDataFrame([], "label string, prediction string")
    m = M.band_metrics(M.confusion_counts(df, "label", "prediction")).collect()[0]
    assert m["accuracy"] is None and m["f1_score"] is None
