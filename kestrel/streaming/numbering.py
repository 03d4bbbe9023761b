"""Row numbers that stay valid while a table grows.

Each micro-batch numbers its new rows from where all earlier ones ended. The
number of rows that each wrote is stored beside them. A micro-batch that is
tried again after a failure holds the same rows in the same order, so it
writes the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.missing import any_missing
from kestrel.operators.prepare import number_rows
from kestrel.session import path_exists
from kestrel.sources.tables import stream_table
from kestrel.streaming.common import state_on_disk, with_trigger, write_epoch


def start_numbering(spark: SparkSession, source: str, key: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Give each complete row of a growing table one number, in ``<out_dir>/numbers``; rows that repeat ``key`` get none."""
    rows = stream_table(spark, source, max_files_per_trigger)
    fresh = rows.where(~any_missing(rows)).select(key).dropDuplicates([key])

    def sink(batch: DataFrame, epoch_id: int) -> None:
        session, counts = batch.sparkSession, f"{out_dir}/counts"
        earlier = session.read.parquet(counts).where(F.col("epoch") < epoch_id).agg(F.sum("n")).first()[0] if path_exists(session, counts) else 0
        numbered = number_rows(batch, [key]).withColumn("row_index", F.col("row_index") + F.lit(earlier or 0))
        write_epoch(numbered, f"{out_dir}/numbers", epoch_id)
        written = session.read.parquet(f"{out_dir}/numbers/epoch={epoch_id}")
        write_epoch(written.agg(F.count(F.lit(1)).alias("n")), counts, epoch_id)

    writer = fresh.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    with state_on_disk(spark):
        return with_trigger(writer, available_now, processing_time).start()


def read_numbers(spark: SparkSession, key: str, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/numbers").select(key, "row_index")
