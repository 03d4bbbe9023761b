"""Catalogue features, statistics and the CSV round trip."""

from __future__ import annotations

import pytest

from kestrel.operators.features import CategoryEncoder, ZScoreScaler
from kestrel.sources.csv import read_csv, read_csv_with_schema, write_csv
from tests.oracle import assert_matches_sql


def test_codes_fixture_and_unseen(spark):
    rows = [(0, "b"), (1, None), (2, "a"), (3, "B"), (4, "a"), (5, "b")]
    df = spark.createDataFrame(rows, "row_id long, category string")
    model = CategoryEncoder(["category"]).fit(df)
    got = [r.category_code for r in model.transform(df).orderBy("row_id").collect()]
    assert got == [2, -1, 1, 0, 1, 2]
    new = spark.createDataFrame([(9, "zzz"), (10, "B")], "row_id long, category string")
    assert {r.row_id: r.category_code for r in model.transform(new).collect()} == {9: -1, 10: 0}


def test_zscore_fixture(spark):
    rows = [(1, 5.0), (2, 5.0), (3, 5.0), (10, 5.0), (None, float("nan"))]
    df = spark.createDataFrame(rows, "quantity long, unit_price double")
    model = ZScoreScaler(["quantity", "unit_price"]).fit(df)
    out = model.transform(df).collect()
    assert [round(r.quantity_z, 6) if r.quantity_z is not None else None for r in out] == [
        -0.848528, -0.565685, -0.282843, 1.697056, None]
    assert [r.unit_price_z for r in out] == [0.0, 0.0, 0.0, 0.0, None]


def test_csv_keeps_text(spark, tmp_path):
    # Made-up rows for the test: quotes, commas, padding and NULLs must survive.
    rows = [(1, 'a "q", b', 1.5), (2, " pad ", None), (3, None, float("nan")), (4, "", 2.0), (5, "ünï, çödé", -0.0)]
    df = spark.createDataFrame(rows, "id long, text string, x double")
    write_csv(df, str(tmp_path / "t"))
    back = {r.id: (r.text, r.x) for r in read_csv_with_schema(spark, str(tmp_path / "t"), df.schema).collect()}
    assert back[1] == ('a "q", b', 1.5) and back[2] == (" pad ", None) and back[3] == (None, None)
    assert back[4] == ("", 2.0) and back[5][0] == "ünï, çödé"


def test_read_csv_infers_types_and_missing(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("a,b,c,d\n1,2.5,true,x\nNA,n/a,False,#N/A\n3,4,TRUE,y\n")
    df = read_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "boolean", "string"]
    assert df.filter("a IS NULL AND b IS NULL AND d IS NULL").count() == 1
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "missing.csv"))
