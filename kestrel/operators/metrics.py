"""Model metrics: squared error for predictions, and support-weighted band metrics.

Band metrics are computed from confusion counts, one small row per
(group, actual, predicted) triple, so a single scan of the scored rows
yields accuracy, precision, recall and F1 together, for string or numeric
labels. Per label c with support s_c (rows whose actual label is c), p_c
(rows predicted c) and t_c (both), over N rows:

- accuracy  = sum t_c / N
- precision = sum s_c * (t_c / p_c) / N, with t_c / p_c = 0 when p_c = 0
- recall    = sum s_c * (t_c / s_c) / N, which equals accuracy
- f1_score  = sum s_c * 2 t_c / (s_c + p_c) / N

Labels that are never true have weight 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def squared_error(df: DataFrame, label: str, prediction: str, group_cols: list[str] | None = None) -> DataFrame:
    """``n_scored`` and ``mse`` over rows where both values are present (not NULL or NaN)."""
    g = group_cols or []
    err = F.when(~F.isnan(label) & ~F.isnan(prediction) & F.col(label).isNotNull() & F.col(prediction).isNotNull(),
                 F.pow(F.col(label) - F.col(prediction), 2))
    return df.groupBy(*g).agg(F.count(err).alias("n_scored"), F.avg(err).alias("mse"))


def confusion_counts(df: DataFrame, actual: str, predicted: str, group_cols: list[str] | None = None) -> DataFrame:
    """Rows per (group, actual, predicted) where both labels are present."""
    g = group_cols or []
    return (
        df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
        .groupBy(*g, F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def band_metrics(counts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``n, accuracy, precision, recall, f1_score`` per group from confusion counts."""
    g = group_cols or []
    by_actual = counts.groupBy(*g, F.col("actual").alias("label")).agg(
        F.sum("n").alias("s"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("t")
    )
    by_predicted = counts.groupBy(*g, F.col("predicted").alias("label")).agg(F.sum("n").alias("p"))
    per_label = by_actual.join(by_predicted, [*g, "label"], "full").select(
        *g, "label",
        F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("t", F.lit(0)).alias("t"), F.coalesce("p", F.lit(0)).alias("p"),
    )
    s, t, p = F.col("s").cast("double"), F.col("t").cast("double"), F.col("p").cast("double")
    total = F.sum("s")
    precision_term = F.when(p > 0, s * t / p).otherwise(F.lit(0.0))
    f1_term = F.when(s + p > 0, s * 2 * t / (s + p)).otherwise(F.lit(0.0))
    return per_label.groupBy(*g).agg(
        total.cast("bigint").alias("n"),
        (F.sum(t) / total).alias("accuracy"),
        (F.sum(precision_term) / total).alias("precision"),
        (F.sum(F.when(s > 0, t).otherwise(0.0)) / total).alias("recall"),
        (F.sum(f1_term) / total).alias("f1_score"),
    )
