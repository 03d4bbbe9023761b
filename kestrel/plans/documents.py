"""The document table as an ordinary CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import run_dir
from kestrel.sources.csv import read_csv, write_csv
from kestrel.sources.tables import read_table


def load_documents_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the documents as one CSV file and load it again with several tasks, line breaks in texts included."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    path = out_dir or run_dir(spark, "documents_csv")
    write_csv(docs, path, one_file=True)
    return read_csv(spark, path, docs.schema)
