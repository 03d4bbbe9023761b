"""Hand-written rows for unusual values: odd CSV fields, joined JSON bodies, infinities, and late or missing stream input."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from kestrel.operators import metrics, pricing as P, profile

INF, NAN = math.inf, math.nan


def land(table, folder, order):
    """Write equal parts of a table as files whose times follow ``order``."""
    os.makedirs(folder)
    size = -(-table.num_rows // len(order))
    for place, part in enumerate(order):
        path = f"{folder}/part-{place}.parquet"
        pq.write_table(table.slice(part * size, size), path)
        os.utime(path, (1_700_000_000 + 10 * place,) * 2)


@pytest.mark.parametrize("body,ok", [
    ('{"product_id":1,"quantity":2}', True), (' {"product_id":1,"quantity":2,"tags":[1]}\n', True),
    ('{"product_id":1,"quantity":2}{"a":1}', False), ('{"product_id":1,"quantity":2} }', False),
    ('{"product_id":1,"quantity":2},{"a":1}', False), ('{"product_id":1,"quantity":2}],[{"a":1}', False)])
def test_one_object_in_a_body(spark, body, ok):
    row = P.parse_requests(spark.createDataFrame([(body,)], "body string")).first()
    assert (row["status"] == P.OK) == ok
    assert P.validate_records(spark.createDataFrame([(body,)], "body string"), {"product_id": "integer"}).first()["valid"] == ok


def test_statistics_with_infinities(spark):
    df = spark.createDataFrame([(x, float(i)) for i, x in enumerate([-INF, 1.0, 2.0, 3.0, INF, NAN, None])], "x double, y double")
    row = profile.describe(df, ["x"]).first()
    assert (row["count"], row["min"], row["max"]) == (5, -INF, INF)
    assert profile.exact_order_statistics(df.where("x is not null and not isnan(x)"), {"x": [0, 1, 2, 3, 4]}, {"x": {"count": 5, "min": -INF, "max": INF}},
                                          collect_limit=0) == {("x", i): v for i, v in enumerate([-INF, 1.0, 2.0, 3.0, INF])}
    assert {r["corr"] for r in profile.correlation(df, ["x", "y"]).where("column_a != column_b").collect()} == {None}


@pytest.mark.parametrize("size", [1e-90, 1.0, 1e90])
def test_correlation_of_tiny_and_huge_values(spark, size):
    df = spark.createDataFrame([(x * size, y * size) for x, y in [(1.0, 2.0), (2.0, 1.0), (3.0, 5.0)]], "x double, y double")
    found = {(r["column_a"], r["column_b"]): r["corr"] for r in profile.correlation(df, ["x", "y"]).collect()}
    assert found["x", "y"] == pytest.approx(0.7205766921228921) and found["y", "y"] == 1


def test_errors_count_infinities(spark):
    df = spark.createDataFrame([(1.0, INF), (1.0, 2.0), (NAN, 1.0), (None, 1.0)], "actual double, prediction double")
    row = metrics.squared_error(df, "actual", "prediction").first()
    assert (row["n_scored"], row["mse"]) == (2, INF)


def test_text_summary(spark):
    df = spark.createDataFrame([("b", None), ("B", None), ("b", None), ("B", None), ("", None), (None, None)], "t string, u string")
    rows = {r["column_name"]: tuple(r)[1:] for r in profile.describe_text(df, ["t", "u"]).collect()}
    assert rows == {"t": (5, 3, "B", 2), "u": (0, 0, None, None)}
