"""Shared pieces of the streaming jobs: triggers, idempotent batch writes."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
NEVER_LATE = "2200-01-01 00:00:00"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_trigger(writer: DataStreamWriter, available_now: bool = True,
                 processing_time: str | None = None) -> DataStreamWriter:
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True) if available_now else writer


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``<path>/epoch=<id>``, replacing a retried attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/epoch={epoch_id}")


def on_log_time(rows: DataFrame, time: str, disorder: str) -> DataFrame:
    """Let timers follow the newest ``time`` of a log, less ``disorder``, without dropping older rows.

    The watermark comes from a branch that lets no row through; the rows
    themselves get a ``clock`` that is never late.
    """
    clock = rows.withColumn("clock", F.col(time)).withWatermark("clock", disorder).where("clock is null")
    return clock.unionByName(rows.withColumn("clock", F.lit(NEVER_LATE).cast("timestamp")))


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started here keep their state in RocksDB, which large state and state of several columns need."""
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, usual)


def start_revised(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Write a stream whose later rows replace earlier ones of the same key; ``read_latest`` reads the result."""
    writer = rows.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: write_epoch(batch, path, epoch))
    with state_on_disk(rows.sparkSession):
        return with_trigger(writer.option("checkpointLocation", checkpoint), available_now, processing_time).start()


def read_latest(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The row of each key that the latest micro-batch wrote."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != "epoch"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "epoch").alias("latest")).select("latest.*")


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise error
