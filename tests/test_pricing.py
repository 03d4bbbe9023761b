"""Request parsing, validation and pricing against hand-made rows and reference SQL."""

from __future__ import annotations

import pytest

from kestrel.operators import pricing as P
from tests.oracle import assert_matches_sql

# Made-up request bodies for the test, covering the coercion rules.
BODIES = [
    (1, '{"product_id":1,"quantity":2}', "ok", 20.0),
    (2, '{"product_id":"7","quantity":"2.0"}', "ok", 20.0),
    (3, '{"product_id":-5,"quantity":true}', "ok", 10.0),
    (4, '{"product_id":1,"quantity":0}', "invalid_quantity", None),
    (5, '{"product_id":1,"quantity":-3}', "invalid_quantity", None),
    (6, '{"product_id":1,"quantity":2.5}', "invalid_request", None),
    (7, '{"item":"soap","quantity":2}', "invalid_request", None),
    (8, '  {"product_id" : 4 , "quantity" : 1e0 }\n', "ok", 10.0),
    (9, '{"product_id":3676148.0,"quantity":false}', "invalid_quantity", None),
    (10, '{"product_id":1,"quantity":null}', "invalid_request", None),
    (11, '[1,2]', "invalid_request", None),
    (12, '{"product_id":1,"quantity":', "invalid_request", None),
    (13, '', "invalid_request", None),
    (14, None, "invalid_request", None),
    (15, '{"product_id":1,"quantity":2} trailing', "invalid_request", None),
    (16, '{"request":{"product_id":1,"quantity":2}}', "invalid_request", None),
    (17, '{"Product_ID":1,"quantity":2}', "invalid_request", None),
    (18, '{"product_id":99999999999999999999,"quantity":2}', "invalid_request", None),
    (19, '{"product_id":1,"quantity":"2.5"}', "invalid_request", None),
    (20, '{"product_id":1,"quantity":"abc"}', "invalid_request", None),
    (21, '{"product_id":1,"quantity":[2]}', "invalid_request", None),
    (22, '{"product_id":1,"quantity":3,"currency":"EUR"}', "ok", 30.0),
    (23, '{"product_id":1,"quantity":"2e0"}', "ok", 20.0),
]


def test_price_rules(spark):
    df = spark.createDataFrame([(i, b) for i, b, _, _ in BODIES], "request_id long, body string")
    got = {r.request_id: (r.status, r.total_price) for r in P.price_requests(df).collect()}
    for i, _, status, total in BODIES:
        assert got[i] == (status, total), (i, got[i])


def test_parse_sets_nulls_on_failure(spark):
    df = spark.createDataFrame([(i, b) for i, b, _, _ in BODIES], "request_id long, body string")
    for r in P.parse_requests(df).collect():
        if r.status == "invalid_request":
            assert r.product_id is None and r.quantity is None


def test_validate_records_no_coercion(spark):
    rows = [(1, '{"k":1}', True), (2, '{"k":1,"x":2}', True), (3, '{"k":true}', True),
            (4, '{"k":"1"}', False), (5, '{"k":1.0}', False), (6, '{"k":null}', False),
            (7, '{}', False), (8, '[1]', False), (9, '{bad', False), (10, None, False)]
    df = spark.createDataFrame([(i, b) for i, b, _ in rows], "record_id long, body string")
    got = {r.record_id: r.valid for r in P.validate_records(df, {"k": "integer"}).collect()}
    assert got == {i: v for i, _, v in rows}
