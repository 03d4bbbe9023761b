"""Table preparation: drop incomplete rows, dense numbering, preview, features, split.

Dense numbering and the seeded split are the two places where row order
matters. Neither uses an unpartitioned window (which would put the whole
table in one task):

- ``number_rows`` range-partitions by the order columns, freezes the
  partitioning with a reliable checkpoint, and adds broadcast per-partition
  offsets (one row per partition) to local positions.
- ``hash_split`` finds the exact k-th smallest hash with a few bounded
  histogram passes, after which the split is a plain filter: no shuffle of
  the rows at all.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.missing import any_missing
from kestrel.session import ensure_checkpoint_dir

LOCAL_BITS = (1 << 33) - 1


def drop_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with no NULL (and no NaN in float columns) in the given columns (default all)."""
    return df.filter(~any_missing(df, columns))


def number_rows(df: DataFrame, order_cols: list[str], index_col: str = "row_index",
                num_partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based ``index_col`` in the order of ``order_cols``.

    Rows with equal order keys get consecutive numbers in unspecified order.
    Distributed: a range shuffle, one checkpoint and a broadcast of one row
    per partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(LOCAL_BITS)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def number_within_groups(df: DataFrame, group_cols: list[str], order_col: str,
                         index_col: str = "row_index", chunk_width: int = 1 << 16) -> DataFrame:
    """Dense 0-based numbering inside each group, in the order of an integer column.

    A window over a whole group would put a huge group in one task. Instead
    rows are numbered inside chunks of ``chunk_width`` consecutive order
    values, and each chunk adds the row count of the group's earlier chunks
    (a small table of one row per group and chunk).
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_width))
    keyed = df.withColumn("_chunk", chunk)
    local = keyed.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(*group_cols, "_chunk").orderBy(order_col)) - 1,
    )
    sizes = keyed.groupBy(*group_cols, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        *group_cols, "_chunk",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(offsets, [*group_cols, "_chunk"])
        .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_chunk", "_local", "_offset")
    )


def preview(df: DataFrame, order_cols: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-k)."""
    return df.orderBy(*order_cols).limit(n)


def features_and_label(df: DataFrame, feature_cols: list[str], label_col: str, key_cols: list[str],
                       as_vector: bool = False) -> DataFrame:
    """Key columns, a ``features`` array of doubles (or ML vector) in order, and ``label``.

    Booleans become 1.0 / 0.0. The label is by convention the table's last column.
    """
    feats = F.array(*[F.col(c).cast("double") for c in feature_cols])
    if as_vector:
        feats = array_to_vector(feats)
    return df.select(*key_cols, feats.alias("features"), F.col(label_col).cast("double").alias("label"))


def split_hash(seed: int, key_cols: list[str]) -> Column:
    """Lower-case md5 hex of ``'<seed>|<key1>|<key2>...'`` (keys in decimal)."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in key_cols]
    return F.md5(F.concat_ws("|", *parts))


def _kth_smallest(df: DataFrame, hash_col: str, key_cols: list[str], k: int, n: int,
                  prefix_chars: int = 3, final_rows: int = 2_000):
    """The (hash, keys) row that is k-th smallest (1-based) by hash, then keys.

    Each pass counts the candidate rows per next hash prefix (at most
    16**prefix_chars = 4096 buckets: a bounded table the driver reads), finds
    the bucket holding the k-th row and narrows to it; md5 spreads rows
    evenly, so each pass divides the candidates by about 4096. A handful of
    rows is then sorted (a distributed top-k) to pick the exact one.
    """
    prefix = ""
    remaining = k
    size = n
    while size > final_rows and len(prefix) < 32:
        sub = df.filter(F.col(hash_col).startswith(prefix)) if prefix else df
        buckets = (
            sub.groupBy(F.substring(hash_col, len(prefix) + 1, prefix_chars).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        below = 0
        for row in sorted(buckets, key=lambda r: r["b"]):
            if below + row["n"] >= remaining:
                prefix, size = prefix + row["b"], row["n"]
                break
            below += row["n"]
        remaining -= below
    sub = df.filter(F.col(hash_col).startswith(prefix)) if prefix else df
    return sub.select(hash_col, *key_cols).orderBy(hash_col, *key_cols).limit(remaining).collect()[-1]


def hash_split(df: DataFrame, key_cols: list[str], fraction: float = 0.2, seed: int = 42,
               split_col: str = "split", n: int | None = None) -> DataFrame:
    """Seeded, reproducible, exact split: ``validation`` gets the ceil(fraction x n) rows
    with the smallest md5 of ``'<seed>|<keys>'`` (ties by the keys), the rest ``train``.

    Keys must identify rows. The result does not depend on partitioning.
    Raises when the training side would be empty. ``n`` is the row count,
    when the caller already knows it.
    """
    hashed = df.withColumn("_h", split_hash(seed, key_cols))
    n = hashed.count() if n is None else n
    k = math.ceil(Fraction(str(fraction)) * n)
    if n - k <= 0:
        raise ValueError(f"training side would be empty: {n} rows, {k} for validation")
    if k == 0:
        return hashed.withColumn(split_col, F.lit("train")).drop("_h")
    cut = _kth_smallest(hashed, "_h", key_cols, k, n)
    names = ["_h", *key_cols]
    row = F.struct(*[F.col(c).alias(c) for c in names])
    bound = F.struct(*[F.lit(cut[c]).cast(hashed.schema[c].dataType).alias(c) for c in names])
    return hashed.withColumn(
        split_col, F.when(row <= bound, F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_h")
