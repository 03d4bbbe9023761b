"""Jobs that follow two streams, in any order of arrival and across restarts."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from kestrel.streaming import errors, quotes
from kestrel.streaming.common import run_to_end


def shuffled(path, seed):
    order = list(range(pq.read_metadata(path).num_rows))
    random.Random(seed).shuffle(order)
    return order


def test_prediction_errors_of_odd_rows(spark, tmp_path):
    # Made-up scores: a repeat, a NULL and a NaN on either side, and an outcome without a prediction.
    nan = float("nan")
    made = spark.createDataFrame([(1, 1, 2.0), (1, 1, 2.0), (2, 1, None), (3, 1, nan), (4, 2, 1.0), (5, 3, None)], "score_id long, batch_id long, prediction double")
    known = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 1.0), (4, nan), (4, None), (9, 1.0)], "score_id long, actual double")
    made.write.parquet(f"{tmp_path}/made")
    known.write.parquet(f"{tmp_path}/known")
    run_to_end(errors.start_prediction_errors(spark, f"{tmp_path}/made", f"{tmp_path}/known", f"{tmp_path}/s", f"{tmp_path}/ck"))
    assert sorted(map(tuple, errors.read_errors(spark, f"{tmp_path}/s").collect())) == [(1, 1, 1, 9.0), (2, 1, 0, None), (3, 0, 0, None)]


def test_corrections_reach_earlier_quotes(spark, tmp_path):
    # Made-up requests of one product; prices arrive after them, the last ones as corrections.
    at = lambda hour: dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc)
    body = '{"product_id": 7, "quantity": 2}'
    requests = spark.createDataFrame([(i, at(i), body) for i in range(1, 7)] + [(1, at(1), body)], "request_id long, received_at timestamp, body string")
    changes = [[(10, at(2), 1.0), (11, at(5), 3.0)], [(12, at(2), 2.0), (13, at(4), None), (11, at(5), 3.0)]]
    requests.write.parquet(f"{tmp_path}/asked")
    for rows in changes:
        spark.createDataFrame([(i, 7, t, p) for i, t, p in rows], "change_id long, product_id long, valid_from timestamp, list_price double").write.mode("append").parquet(f"{tmp_path}/changed")
        run_to_end(quotes.start_quotes(spark, f"{tmp_path}/asked", f"{tmp_path}/changed", f"{tmp_path}/q", f"{tmp_path}/ck"))
    found = {r["request_id"]: r["total_price"] for r in quotes.read_quotes(spark, f"{tmp_path}/q").collect()}
    assert found == {1: None, 2: 4.0, 3: 4.0, 4: None, 5: 6.0, 6: 6.0}


def test_products_share_state_but_not_prices(spark, tmp_path):
    # Made-up requests of 50 products, each with a price of its own; those of the first ten are corrected later.
    at = lambda hour: dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc)
    requests = [(10 * p + hour, at(hour), f'{{"product_id": {p}, "quantity": 1}}') for p in range(1, 51) for hour in (1, 3)]
    spark.createDataFrame(requests, "request_id long, received_at timestamp, body string").write.parquet(f"{tmp_path}/asked")
    for rows in ([(p, p, at(2), float(p)) for p in range(1, 51)], [(100 + p, p, at(2), p + 0.5) for p in range(1, 11)]):
        spark.createDataFrame(rows, "change_id long, product_id long, valid_from timestamp, list_price double").write.mode("append").parquet(f"{tmp_path}/changed")
        query = quotes.start_quotes(spark, f"{tmp_path}/asked", f"{tmp_path}/changed", f"{tmp_path}/q", f"{tmp_path}/ck", parts=1, groups=2)
        run_to_end(query)
        # Each group has one row of price changes and one block of requests.
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 4
    found = {r["request_id"]: r["list_price"] for r in quotes.read_quotes(spark, f"{tmp_path}/q").collect()}
    assert found == {10 * p + hour: None if hour == 1 else p + 0.5 * (p <= 10) for p in range(1, 51) for hour in (1, 3)}
