"""Prediction errors whose outcomes are a stream of their own.

A prediction is made days before its outcome is known, and either may be
delivered first. A stream-stream join by ``score_id`` waits for the other side
without a time limit. Every micro-batch adds its own sums for each batch of
scores, which readers add up; a retried micro-batch replaces its sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.missing import nan_to_null
from kestrel.sources.tables import stream_table
from kestrel.streaming.common import state_on_disk, with_trigger, write_epoch


def _values(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn(name, nan_to_null(name, rows.schema[name].dataType))


def error_events(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row for each prediction when it arrives, and one more when its outcome is known too.

    ``predictions(score_id, batch_id, prediction)`` and ``outcomes(score_id,
    actual)`` may repeat rows. NULL and NaN are no prediction and no outcome.
    """
    made = _values(predictions.select("score_id", "batch_id", "prediction"), "prediction").dropDuplicates(["score_id"])
    known = _values(outcomes.select(F.col("score_id").alias("outcome_id"), "actual"), "actual").where("actual is not null")
    matched = made.where("prediction is not null").join(known.dropDuplicates(["outcome_id"]), F.expr("score_id = outcome_id"))
    no_error = F.lit(None).cast("double").alias("squared_error")
    return made.select("batch_id", F.col("prediction").isNotNull().cast("long").alias("made"), no_error).unionByName(
        matched.select("batch_id", F.lit(0).cast("long").alias("made"), F.pow(F.col("actual") - F.col("prediction"), 2).alias("squared_error")))


def start_prediction_errors(spark: SparkSession, predictions: str, outcomes: str, out_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Follow two folders, of predictions and of outcomes, and keep sums of squared errors in ``out_path``."""
    events = error_events(stream_table(spark, predictions, max_files_per_trigger), stream_table(spark, outcomes, max_files_per_trigger))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        sums = batch.groupBy("batch_id").agg(F.sum("made").alias("n_predictions"), F.count("squared_error").alias("n_matched"),
                                             F.sum("squared_error").alias("squared_errors"))
        write_epoch(sums, out_path, epoch_id)

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    with state_on_disk(spark):
        return with_trigger(writer, available_now, processing_time).start()


def read_errors(spark: SparkSession, out_path: str) -> DataFrame:
    """Predictions, matched predictions and mean squared error of each batch so far; the error is NULL without a match."""
    sums = spark.read.parquet(out_path).groupBy("batch_id").agg(
        *[F.sum(c).alias(c) for c in ("n_predictions", "n_matched", "squared_errors")])
    return sums.select("batch_id", "n_predictions", "n_matched", F.try_divide("squared_errors", "n_matched").alias("mse"))
