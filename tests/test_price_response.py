"""Elasticities and effects of price changes, and row numbers of a growing table."""

from __future__ import annotations

import math

import pytest

from kestrel.plans import demand, price_response
from tests.oracle import assert_same_rows, duckdb_frame, spark_frame


def test_elasticity_matches_sql(spark, sf01_dir):
    found = price_response.price_elasticity_per_product(spark, sf01_dir)
    assert_same_rows(spark_frame(found), duckdb_frame(price_response.PRICE_ELASTICITY_SQL, sf01_dir), ["product_id"], rel=1e-6)


def test_elasticity_of_an_exact_curve(spark, tmp_path):
    # Made-up demand: units = 900 * price ** -1.5 for product 1, and one price only for product 2.
    rows = [(i, 1, p, 900 * p ** -1.5) for i, p in enumerate([1.0, 1.01, 4.0, 9.0])] + [(9, 2, 0.1, 3.0), (10, 2, 0.1, 5.0), (11, 2, math.nan, 1.0), (12, 3, 1.0, 0.0)]
    spark.createDataFrame(rows + rows[:2], "obs_id long, product_id long, price double, units_sold double").write.parquet(f"{tmp_path}/demand_history.parquet")
    found = {r[0]: (r[1], r[2]) for r in price_response.price_elasticity_per_product(spark, str(tmp_path)).collect()}
    assert found == {1: (4, pytest.approx(-1.5)), 2: (2, None)}


def test_price_changes_match_sql(spark, small_dir):
    found = price_response.price_change_effect(spark, small_dir)
    assert_same_rows(spark_frame(found), duckdb_frame(price_response.PRICE_CHANGE_EFFECT_SQL, small_dir), ["change_id"], rel=1e-9)
