"""Steps that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_dir
from kestrel.sources.csv import quoted_name
from kestrel.sources.tables import read_table, spread


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    repeating the work or depending on an executor's memory.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the document table, spread over the cluster's cores."""
    return spread(read_table(spark, data_dir, "documents").select(*columns))


def set_aside(docs: DataFrame, *names: str, **added: Column) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but the named ones called by their position, and a selection that restores their names.

    Steps in between may then add columns of other names without touching the
    table's own. ``added`` are such columns, made from those of ``docs``.
    """
    at = {c: F.col(c) if c in names else F.col(f"c{i}") for i, c in enumerate(docs.columns)}
    renamed = [F.col(quoted_name(c)).alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in names]
    return docs.select(*names, *renamed, *[c.alias(n) for n, c in added.items()]), [column.alias(c) for c, column in at.items()]
