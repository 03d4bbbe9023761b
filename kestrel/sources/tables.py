"""The Parquet tables of the pricing service, read by name from a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schemas the jobs rely on; reading with them keeps scans pruned to the
# selected columns and fails fast when a table drifts.
PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("pack_size", T.LongType()),
    T.StructField("launched_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

DEMAND_COLUMNS = [
    "obs_id", "obs_date", "store_id", "product_id", "price", "competitor_price",
    "promo", "stock_level", "weekday", "units_sold",
]

TABLES = ("products", "pricing_requests", "demand_history", "score_log", "landing_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; timestamps without zone are taken as UTC instants.

    A missing table raises ``FileNotFoundError`` (checked by Spark on the
    file system the path names, which may be remote).
    """
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    return _as_instants(df)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Row groups bound how finely a Parquet file splits, so a table stored as
    a few large files would run row-heavy work (JSON or CSV parsing) in a
    few tasks. Planning the scan costs no job; the round-robin shuffle is
    only added when the scan is too coarse.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _as_instants(df: DataFrame) -> DataFrame:
    cols = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast(T.TimestampType()).alias(field.name))
            changed = True
        else:
            cols.append(F.col(field.name))
    return df.select(*cols) if changed else df


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a file or a folder of files) as a stream of appended files.

    The file source only accepts folders and patterns, so a plain path is
    turned into a pattern matching exactly that name (a file or a folder).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_instants(reader.parquet(_as_pattern(path)))


def _as_pattern(path: str) -> str:
    trimmed = path.rstrip("/")
    if any(ch in trimmed for ch in "*?[{"):
        return trimmed
    return f"{trimmed[:-1]}[{trimmed[-1]}]"
