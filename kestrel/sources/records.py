"""Records of CSV files whose quoted fields may hold line breaks, read by several tasks at once.

A reader that starts in the middle of a file cannot tell whether the next line
break ends a record or belongs to a quoted text. The number of quotes before it
can: it is odd inside a quoted field, since a quote within one is written
twice. So every block of a file counts its quotes, the counts of earlier blocks
are added up, and each line then knows whether it begins a record. Lines are
joined within their block; only a record that goes on in a later block is
completed from there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as they stand between line feeds, with their file, block and order. A missing path raises ``FileNotFoundError``."""
    try:
        text = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"))


def first_record(spark: SparkSession, path: str) -> str:
    """The first record of a file, or of one of a folder's files. A file without one raises ``ValueError``."""
    lines, n = _lines(spark, path).select("text"), 1
    while True:
        found = [r[0] for r in lines.head(n)]
        for end in range(1, len(found) + 1):
            record = "\n".join(found[:end])
            if record.count('"') % 2 == 0:
                return record.removesuffix("\r")
        if len(found) < n:
            raise ValueError(f"no header in {path}")
        n *= 8


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` for each record of the CSV files at ``path`` but their headers; blank lines outside quotes are skipped.

    The result does not depend on where files are divided. A field either is
    quoted as a whole or holds no quote.
    """
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    lines = _lines(spark, path).withColumn("quotes", quotes.cast("long"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before_block"))

    in_block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.join(blocks, ["file", "block"]).withColumn("begins", F.when((F.col("before_block") + before) % 2 == 0, F.col("line")))
    placed = placed.withColumn("start", F.max("begins").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    in_order = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line", "text"))), lambda l: l["text"]), "\n")
    pieces = placed.groupBy("file", "block", "start").agg(in_order.alias("text"))

    # The rest of a record belongs to the last one that began in an earlier block.
    last = pieces.groupBy("file", "block").agg(F.max("start").alias("last_start"))
    last = last.select("file", "block", F.last("last_start", ignorenulls=True).over(earlier).alias("goes_on"))
    rests = pieces.where("start is null").join(last, ["file", "block"]).groupBy("file", "goes_on").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "text"))), lambda p: p["text"]), "\n").alias("rest"))
    first = F.min("block").over(Window.partitionBy("file"))
    header = pieces.where("start is not null").groupBy("file", "block").agg(F.min("start").alias("header")).withColumn(
        "first", first).where("block = first").select(F.col("file").alias("header_file"), "header")
    whole = pieces.where("start is not null").join(rests.withColumnRenamed("file", "rest_file"), F.expr("file = rest_file and start = goes_on"), "left")
    whole = whole.join(header, F.expr("file = header_file and start = header"), "left_anti")
    record = F.concat_ws("\n", "text", "rest")
    return whole.select(F.regexp_replace(record, "\r$", "").alias("record")).where("record != ''")
