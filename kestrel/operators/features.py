"""Feature transforms with reusable fitted state: category codes and z-scores.

Fitting and applying are separate, so scoring new data reuses the state
learned on the training data; both states can be saved and loaded.

- ``CategoryEncoder``: code = 0-based rank of the value among the column's
  sorted distinct non-NULL values (binary string order, so case and white
  space matter); NULL and values unseen when fitted get -1. MLlib's
  ``StringIndexer`` orders by frequency and gives NULL the last index, so it
  is not a substitute.
- ``ZScoreScaler``: ``(x - mean) / sd`` with the population deviation; NaN is
  treated as NULL and stays NULL; a constant column gives exactly 0. MLlib's
  ``StandardScaler`` uses the sample deviation, so plain expressions are used.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.missing import nan_to_null
from kestrel.operators.prepare import number_rows

# Dictionaries up to this many values are numbered in one task and
# broadcast when applied; larger ones use the distributed numbering and a
# shuffle join.
SMALL_DICTIONARY = 1_000_000


@dataclass
class CategoryEncoderModel:
    dictionaries: dict[str, DataFrame]
    sizes: dict[str, int]
    suffix: str = "_code"

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for col, dictionary in self.dictionaries.items():
            code = f"{col}{self.suffix}"
            d = dictionary.select(F.col("value").alias(f"_v_{col}"), F.col("code").alias(f"_c_{col}"))
            if self.sizes[col] <= SMALL_DICTIONARY:
                d = F.broadcast(d)
            out = out.join(d, out[col] == d[f"_v_{col}"], "left").withColumn(
                code, F.coalesce(F.col(f"_c_{col}"), F.lit(-1)).cast("int")
            ).drop(f"_v_{col}", f"_c_{col}")
        return out

    def save(self, path: str) -> None:
        for col, dictionary in self.dictionaries.items():
            dictionary.write.mode("overwrite").parquet(f"{path}/{col}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: list[str], suffix: str = "_code") -> "CategoryEncoderModel":
        dictionaries = {c: spark.read.parquet(f"{path}/{c}") for c in columns}
        sizes = {c: d.count() for c, d in dictionaries.items()}
        return cls(dictionaries, sizes, suffix)


@dataclass
class CategoryEncoder:
    columns: list[str]
    suffix: str = "_code"

    def fit(self, df: DataFrame) -> CategoryEncoderModel:
        dictionaries, sizes = {}, {}
        for col in self.columns:
            values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
            n = values.count()
            if n <= SMALL_DICTIONARY:
                coded = values.withColumn("code", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))
            else:
                coded = number_rows(values, ["value"], "code").withColumn("code", F.col("code").cast("int"))
            dictionaries[col] = coded.select("value", "code")
            sizes[col] = n
        return CategoryEncoderModel(dictionaries, sizes, self.suffix)


@dataclass
class ZScoreModel:
    stats: dict[str, dict] = field(default_factory=dict)
    suffix: str = "_z"

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for col, s in self.stats.items():
            x = nan_to_null(col, df.schema[col].dataType).cast("double")
            if s["mean"] is None:
                z = F.lit(None).cast("double")
            elif s["constant"]:
                z = F.when(x.isNotNull(), F.lit(0.0))
            else:
                z = (x - F.lit(s["mean"])) / F.lit(s["sd"])
            out = out.withColumn(f"{col}{self.suffix}", z)
        return out

    def to_json(self) -> str:
        return json.dumps({"suffix": self.suffix, "stats": self.stats})

    @classmethod
    def from_json(cls, text: str) -> "ZScoreModel":
        obj = json.loads(text)
        return cls(obj["stats"], obj["suffix"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ZScoreModel":
        return cls.from_json(spark.read.text(path).collect()[0][0])


@dataclass
class ZScoreScaler:
    columns: list[str]
    suffix: str = "_z"

    def fit(self, df: DataFrame) -> ZScoreModel:
        aggs = []
        for c in self.columns:
            x = nan_to_null(c, df.schema[c].dataType).cast("double")
            aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd"),
                     F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
        row = df.agg(*aggs).collect()[0]
        stats = {}
        for c in self.columns:
            stats[c] = {
                "mean": row[f"{c}__mean"], "sd": row[f"{c}__sd"],
                "constant": row[f"{c}__min"] is not None and (row[f"{c}__min"] == row[f"{c}__max"] or not row[f"{c}__sd"]),
            }
        return ZScoreModel(stats, self.suffix)
