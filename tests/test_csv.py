"""CSV files that a dataframe library would read, however they are divided between tasks."""

from __future__ import annotations

import csv
import io
import random

import pytest

from kestrel.plans import documents
from kestrel.sources.csv import MISSING_TOKENS, read_csv
from tests.oracle import assert_same_rows, spark_frame


@pytest.fixture(params=["16", "97", "100000"])
def block_bytes(spark, request):
    """Divide files after so many bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    usual = {n: spark.conf.get(n) for n in names}
    for name in names:
        spark.conf.set(name, request.param)
    yield
    for name, value in usual.items():
        spark.conf.set(name, value)


def write(path, rows, **options):
    text = io.StringIO(newline="")
    csv.writer(text, **options).writerows(rows)
    path.write_text(text.getvalue(), encoding="utf-8", newline="")
    return str(path)


def test_line_breaks_in_quotes(spark, tmp_path, block_bytes):
    rng = random.Random(1)
    parts = ["a", "\n", "\r\n", "\r", ",", '"', '""', " ", "é漢", "\\", "id,text\n", "\n\n", 'x"\n1,"']
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    path = write(tmp_path / "t.csv", [("id", "the text"), *rows], lineterminator=rng.choice(["\n", "\r\n"]), quoting=csv.QUOTE_ALL)
    found = read_csv(spark, path)
    assert found.columns == ["id", "the text"] and found.dtypes[0][1] == "bigint"
    assert dict(map(tuple, found.collect())) == {i: t or None for i, t in rows}


def test_short_rows_and_missing_tokens(spark, tmp_path, block_bytes):
    path = tmp_path / "t.csv"
    path.write_text('A,a,b.c\n1,x,2.5\n2\n\n3,"NA",\r\n4,na,"n/a"\n')
    found = read_csv(spark, str(path))
    assert found.columns == ["A", "a", "b.c"]
    assert sorted(map(tuple, found.collect())) == [(1, "x", 2.5), (2, None, None), (3, None, None), (4, "na", None)]


@pytest.mark.parametrize("text,error", [("a,a,\n1,2,3\n", ValueError), ("a,\n1,2\n", ValueError), ("", ValueError)])
def test_refused_headers(spark, tmp_path, text, error):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(error):
        read_csv(spark, str(tmp_path / "t.csv"))


def test_long_rows_fail_and_folders_have_a_header_in_each_file(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="more than the 2 cells"):
        read_csv(spark, str(tmp_path / "long.csv")).collect()
    (tmp_path / "many").mkdir()
    for i in range(3):
        (tmp_path / "many" / f"{i}.csv").write_text(f"a,b\n{i},x\n")
    assert sorted(r["a"] for r in read_csv(spark, str(tmp_path / "many")).collect()) == [0, 1, 2]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_come_back(spark, data_root, tmp_path, folder):
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    found = documents.load_documents_csv(spark, f"{data_root}/{folder}", str(tmp_path / "csv"))
    assert spark.read.text(str(tmp_path / "csv")).rdd.getNumPartitions() > 1
    want = spark_frame(spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select(found.columns))
    for column in ("text", "lang", "source"):
        want[column] = want[column].where(~want[column].isin(MISSING_TOKENS), None)
    assert_same_rows(spark_frame(found), want, ["doc_id"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
