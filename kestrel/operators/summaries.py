"""Daily summaries of a table's measures, which describe any range of days without a new scan.

A summary holds what merges exactly (count, mean, sum of squared deviations,
extremes) and a quantile sketch. New days, and late rows of old ones, are
appended as summaries of their own; nothing stored is read or changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.missing import nan_to_null
from kestrel.operators.profile import DESCRIBE_COLUMNS, QUARTILES

# Rank error of merged sketches: below 0.3 % of the rows in 99 of 100 cases, and exact for fewer rows than this.
SKETCH_SIZE = 1_000
SCHEMA = "day date, column_name string, count long, mean double, squares double, min double, max double, sketch binary"


def summarize_days(df: DataFrame, date_col: str, columns: list[str], sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One summary of each numeric column for each day of ``df``; rows without a date are left out.

    NULL and NaN are skipped. A column without values on a day has count 0.
    """
    summaries = []
    for c in columns:
        value = nan_to_null(c, df.schema[c].dataType).cast("double")
        summaries.append(F.struct(
            F.lit(c).alias("column_name"), F.count(value).alias("count"), F.avg(value).alias("mean"),
            (F.var_pop(value) * F.count(value)).alias("squares"), F.min(value).alias("min"), F.max(value).alias("max"),
            F.kll_sketch_agg_double(value, sketch_size).alias("sketch")).alias(c))
    days = df.filter(F.col(date_col).isNotNull()).groupBy(F.col(date_col).cast("date").alias("day")).agg(*summaries)
    return days.select("day", F.inline(F.array(*[F.col(f"`{c}`") for c in columns])))


def add_summaries(df: DataFrame, date_col: str, columns: list[str], path: str, sketch_size: int = SKETCH_SIZE) -> None:
    """Append the summaries of ``df`` to those stored at ``path``. Each row is to be added once."""
    summarize_days(df, date_col, columns, sketch_size).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def describe_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Summary statistics of each column over each of ``ranges(range_start, range_end)``, both days included.

    Returns ``range_start, range_end`` and the columns of ``describe``, for
    each range that has a stored day. Count, mean, sample standard deviation
    and extremes are exact; a quartile is a value of the range, close to the
    exact one in rank. Without values, the count is 0 and the rest NULL.
    """
    days = ranges.distinct().select("range_start", "range_end", F.explode(F.sequence("range_start", "range_end")).alias("day"))
    merged = days.join(summaries, "day").groupBy("range_start", "range_end", "column_name").agg(
        F.sum("count").alias("count"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.collect_list(F.when(F.col("count") > 0, F.struct("count", "mean", "squares"))).alias("parts"),
        F.kll_merge_agg_double("sketch").alias("sketch"))
    total = lambda value: F.aggregate("parts", F.lit(0.0), lambda sum_, part: sum_ + value(part))
    # Weights instead of a sum of all values, which could overflow.
    merged = merged.withColumn("mean", F.when(F.col("count") > 0, total(lambda p: p["mean"] * (p["count"] / F.col("count")))))
    squares = total(lambda p: p["squares"] + p["count"] * F.pow(p["mean"] - F.col("mean"), 2))
    std = F.when(F.col("count") > 1, F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(squares / (F.col("count") - 1))))
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(f"q{q * 100:.0f}") for q in QUARTILES]
    return merged.withColumn("std", std).select("*", *quartiles).select("range_start", "range_end", *DESCRIBE_COLUMNS)
