"""Headered CSV in and out, losing nothing on the way.

Spark's CSV defaults are not round-trip safe: the writer trims white space
and escapes quotes with a backslash, and the reader splits ``"a ""q"", b"``
across two columns. These helpers set the options that keep text exact:
doubled-quote escaping, no trimming, NULL as an empty field and the empty
string as ``""``.

``read_csv`` mirrors a dataframe library's loader: every field is read as
text, the usual missing-value tokens become NULL, and each column gets the
narrowest of bigint, double, boolean or string that holds all its values
(one aggregate pass). A missing path raises ``FileNotFoundError``.
"""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.records import csv_records, first_record

# Text a dataframe loader reads as missing by default.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

# The reader cannot tell a quoted empty field from NULL when both map to
# the empty string, so quoted empty fields are read as this marker first.
EMPTY_MARKER = "\u0001empty\u0001"

READ_OPTIONS = {
    "emptyValue": EMPTY_MARKER,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_TEXT = ("True", "False", "TRUE", "FALSE", "true", "false")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, one_file: bool = False) -> None:
    """Write headered CSV without an index column, overwriting by default.

    ``one_file`` puts all rows in a single file, which a single task then writes.
    """
    writer = (df.coalesce(1) if one_file else df).write.mode(mode).options(**WRITE_OPTIONS).option("quoteAll", one_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _load(spark: SparkSession, path: str, schema: T.StructType | None, multi_line: bool) -> DataFrame:
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.csv(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read headered CSV with an explicit schema; NaN reads back as NULL."""
    df = _load(spark, path, schema, multi_line)
    return df.select(*[_restore(f).alias(f.name) for f in schema.fields])


def _restore(f: T.StructField):
    col = F.col(f"`{f.name}`")
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    if isinstance(f.dataType, T.StringType):
        return F.when(col == EMPTY_MARKER, F.lit("")).otherwise(col)
    return col


def header_names(record: str) -> list[str]:
    """Column names of a header; repeated and blank ones raise ``ValueError``."""
    names = next(csv.reader([record]))
    if len(set(names)) < len(names) or "" in names:
        raise ValueError(f"repeated or blank column name in header: {record[:200]}")
    return names


def inferred_types(cleaned: DataFrame) -> T.StructType:
    """The narrowest of bigint, double, boolean and string that holds all values of each text column; double without values."""
    checks = []
    for i, c in enumerate(cleaned.columns):
        v = F.col(quoted_name(c))
        checks += [
            F.bool_and(v.isNull() | (v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull())).alias(f"int{i}"),
            F.bool_and(v.isNull() | v.rlike(DECIMAL_TEXT)).alias(f"dec{i}"),
            F.bool_and(v.isNull() | v.isin(*BOOLEAN_TEXT)).alias(f"bool{i}"),
            F.count(v).alias(f"n{i}"),
        ]
    row = cleaned.agg(*checks).first()
    kinds = [T.DoubleType() if not row[f"n{i}"] else T.LongType() if row[f"int{i}"] else T.DoubleType() if row[f"dec{i}"]
             else T.BooleanType() if row[f"bool{i}"] else T.StringType() for i in range(len(cleaned.columns))]
    return T.StructType([T.StructField(c, k) for c, k in zip(cleaned.columns, kinds)])


def quoted_name(name: str) -> str:
    """A column name as an expression, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             missing_tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Read headered CSV as a dataframe library does, in parallel even where quoted texts hold line breaks.

    Cells that equal a missing token, quoted or not, are NULL, as are the last
    cells of a short row. Without a ``schema``, types are inferred from all
    values. Repeated and blank column names raise ``ValueError``, a missing
    path ``FileNotFoundError``; a row with more cells than the header fails
    the job that reads it.
    """
    names = header_names(first_record(spark, path))
    # Positions stand for names until the end, since names may differ in case only.
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names) + 1)])
    options = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = csv_records(spark, path).select(F.from_csv("record", cells.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options).alias("row"))
    known = lambda c: F.when(~F.col(f"row.{c}").isin(*missing_tokens), F.col(f"row.{c}"))
    too_long = F.col(f"row.c{len(names)}").isNotNull()
    first = F.when(too_long, F.raise_error(F.lit(f"a row has more than the {len(names)} cells of its header"))).otherwise(known("c0"))
    cleaned = parsed.select(first.alias("c0"), *[known(f"c{i}").alias(f"c{i}") for i in range(1, len(names))])
    kinds = [f.dataType for f in (schema or inferred_types(cleaned)).fields]
    if schema is not None and schema.fieldNames() != names:
        raise ValueError(f"the header {names} is not that of the schema {schema.fieldNames()}")
    typed = [(F.lower(f"c{i}") if isinstance(k, T.BooleanType) else F.col(f"c{i}")).cast(k).alias(n) for i, (n, k) in enumerate(zip(names, kinds))]
    return cleaned.select(*typed)
