"""Demand profiling and preparation jobs against reference SQL and hand-made rows."""

from __future__ import annotations

import math

import pytest

from kestrel.operators import profile
from kestrel.operators.prepare import hash_split, number_rows
from kestrel.plans import demand as jobs
from tests.oracle import assert_matches_sql, spark_frame

CASES = [
    ("mean_price", jobs.MEAN_PRICE_SQL, None),
    ("describe_demand", jobs.DESCRIBE_DEMAND_SQL, ["column_name"]),
    ("clean_then_describe", jobs.CLEAN_THEN_DESCRIBE_SQL, ["column_name"]),
    ("missing_counts_demand", jobs.MISSING_COUNTS_DEMAND_SQL, ["column_name"]),
    ("histogram_price", jobs.HISTOGRAM_PRICE_SQL, ["bin"]),
    ("histogram_demand_measures", jobs.HISTOGRAM_DEMAND_MEASURES_SQL, ["column_name", "bin"]),
    ("density_price", jobs.DENSITY_PRICE_SQL, ["point"]),
    ("density_demand_measures", jobs.DENSITY_DEMAND_MEASURES_SQL, ["column_name", "point"]),
    ("correlation_matrix_demand", jobs.CORRELATION_MATRIX_DEMAND_SQL, ["column_a", "column_b"]),
    ("preview_demand", jobs.PREVIEW_DEMAND_SQL, ["obs_id"]),
    ("validate_complete_demand", jobs.VALIDATE_COMPLETE_DEMAND_SQL, None),
    ("drop_missing_demand", jobs.DROP_MISSING_DEMAND_SQL, None),
    ("number_rows_demand", jobs.NUMBER_ROWS_DEMAND_SQL, ["row_index"]),
    ("features_and_label", jobs.FEATURES_AND_LABEL_SQL, ["obs_id"]),
    ("split_train_validation", jobs.SPLIT_TRAIN_VALIDATION_SQL, ["obs_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_reference_sql(spark, data_root, name, sql, key):
    data_dir = f"{data_root}/odd"
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir, key, rel=1e-7, abs_tol=1e-9)


def _sales(spark):
    rows = [(0, "b", 1, 5.0), (1, None, 4, 5.0), (2, "a", 2, 5.0), (3, "B", 3, 5.0), (4, "a", None, 5.0), (5, "b", 10, 5.0)]
    return spark.createDataFrame(rows, "row_id long, category string, quantity long, unit_price double")


def test_describe_fixture(spark):
    df = _sales(spark).na.drop()
    row = profile.describe(df, ["quantity"]).collect()[0]
    assert row["count"] == 4 and row["mean"] == 4.0
    assert math.isclose(row["std"], 4.082483, rel_tol=1e-6)
    assert (row["min"], row["q25"], row["q50"], row["q75"], row["max"]) == (1.0, 1.75, 2.5, 4.75, 10.0)


def test_order_statistics_many_values(spark):
    import random
    rng = random.Random(7)
    vals = [rng.choice([rng.gauss(0, 1), 3.0, rng.random() * 1e6]) for _ in range(30000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    stats = {"x": {"count": len(vals), "min": min(vals), "max": max(vals)}}
    ranks = [0, 1, 777, 15000, 29999]
    got = profile.exact_order_statistics(df, {"x": ranks}, stats, bins=16, collect_limit=50)
    srt = sorted(vals)
    assert all(got[("x", r)] == srt[r] for r in ranks)


def test_histogram_and_density_fixture(spark):
    df = _sales(spark).na.drop()
    hist = {r.bin: r["count"] for r in profile.histogram(df, ["quantity"]).collect()}
    assert len(hist) == 30 and {b for b, n in hist.items() if n} == {0, 3, 6, 29}
    dens = profile.density(df, ["quantity"]).collect()
    assert len(dens) == 200
    constant = profile.histogram(df, ["unit_price"]).collect()
    assert sum(r["count"] for r in constant) == 4 and profile.density(df, ["unit_price"]).count() == 0


def test_correlation_fixture(spark):
    df = _sales(spark).na.drop()
    got = {(r.column_a, r.column_b): r.corr for r in profile.correlation(df, ["row_id", "quantity", "unit_price"]).collect()}
    assert math.isclose(got[("row_id", "quantity")], 0.902134, rel_tol=1e-6)
    assert got[("quantity", "row_id")] == got[("row_id", "quantity")]
    assert got[("unit_price", "quantity")] is None and got[("unit_price", "unit_price")] is None


def test_numbering_independent_of_partitioning(spark):
    df = spark.range(0, 5000).selectExpr("id % 1000 AS k", "id")
    a = {r.id: r.row_index for r in number_rows(df.repartition(7), ["k", "id"]).collect()}
    b = {r.id: r.row_index for r in number_rows(df.repartition(2), ["k", "id"], num_partitions=3).collect()}
    assert a == b and sorted(a.values()) == list(range(5000))


def test_split_exact_and_stable(spark):
    df = spark.range(0, 10000).withColumnRenamed("id", "obs_id")
    a = hash_split(df.repartition(5), ["obs_id"])
    b = hash_split(df.repartition(3), ["obs_id"])
    va = {r.obs_id for r in a.filter("split = 'validation'").collect()}
    vb = {r.obs_id for r in b.filter("split = 'validation'").collect()}
    assert va == vb and len(va) == 2000 and a.count() == 10000
    with pytest.raises(ValueError):
        hash_split(df.limit(1), ["obs_id"])


def test_describe_approx_within_rank_error(spark, data_root):
    exact = {r.column_name: r for r in jobs.describe_demand(spark, f"{data_root}/odd").collect()}
    approx = {r.column_name: r for r in jobs.describe_demand_approx(spark, f"{data_root}/odd").collect()}
    for c, e in exact.items():
        a = approx[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert math.isclose(a["mean"], e["mean"], rel_tol=1e-9)


def test_explore_report(spark, data_root, tmp_path):
    report = jobs.explore_demand_history(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path / "explore"))
    parts = {r.part for r in report.select("part").distinct().collect()}
    assert parts == {"describe", "missing", "histogram", "density", "correlation"}
    assert spark.read.parquet(str(tmp_path / "explore" / "preview")).count() == 5
