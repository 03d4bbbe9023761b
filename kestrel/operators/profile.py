"""Table profiling: summary statistics, missing counts, histograms, kernel density, correlation.

Every operator is a whole-table aggregate with map-side partial aggregation,
so the shuffle carries one small row per task, never the rows themselves.

Exact quantiles do not use ``percentile`` (it buffers every value of a column
in one task). ``exact_order_statistics`` instead narrows each wanted rank with
a few bounded histogram passes: each pass counts the values of the current
interval in ``bins`` equal-width bins, keeps the bin holding the rank and
repeats inside it, until the bin holds one distinct value or few enough values
to sort. The driver only ever reads ``bins`` rows per wanted rank.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.missing import finite, is_missing, nan_to_null

DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
QUARTILES = (0.25, 0.5, 0.75)


def column_mean(df: DataFrame, column: str, alias: str = "mean_column") -> DataFrame:
    """Mean of a column as a one-row named feature, skipping NULL and NaN."""
    dtype = df.schema[column].dataType
    return df.agg(F.avg(nan_to_null(column, dtype)).alias(alias))


def validate_complete(df: DataFrame) -> DataFrame:
    """One row: ``valid`` (no missing cell anywhere) and ``rows_with_missing``."""
    fields = df.schema.fields
    missing_any = F.lit(False)
    for f in fields:
        missing_any = missing_any | is_missing(f.name, f.dataType)
    return df.agg(F.count_if(missing_any).alias("rows_with_missing")).select(
        (F.col("rows_with_missing") == 0).alias("valid"), "rows_with_missing"
    )


def missing_counts(df: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``(column_name, missing)``: NULL (and NaN in float columns) per column, in table order."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in fields])
    long = wide.unpivot([], [f.name for f in fields], "column_name", "missing")
    return long if keep_zero else long.filter(F.col("missing") > 0)


def _long_values(df: DataFrame, columns: list[str], finite_only: bool = False) -> DataFrame:
    """``(column_name, value)`` for the non-missing values of the columns, as doubles."""
    def val(c: str) -> Column:
        v = nan_to_null(c, df.schema[c].dataType).cast("double")
        return finite(v) if finite_only else v

    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), val(c).alias("value")) for c in columns])
    return df.select(F.inline(entries)).filter(F.col("value").isNotNull())


def _moments(df: DataFrame, columns: list[str], finite_only: bool = False) -> dict[str, dict]:
    """Count, mean, sample std, min and max per column (one aggregate, one row to the driver)."""
    aggs = []
    for c in columns:
        v = nan_to_null(c, df.schema[c].dataType).cast("double")
        if finite_only:
            v = finite(v)
        aggs += [
            F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs).collect()[0]
    return {c: {k: row[f"{c}__{k}"] for k in ("count", "mean", "std", "min", "max")} for c in columns}


def exact_order_statistics(df: DataFrame, wanted: dict[str, list[int]], stats: dict[str, dict],
                           bins: int = 1024, collect_limit: int = 50_000) -> dict[tuple[str, int], float]:
    """Values at 0-based ranks of the sorted non-missing values of each column.

    ``wanted`` maps a column to its ranks; ``stats`` gives each column's
    ``count``, ``min`` and ``max``. All pending ranks share each pass.
    Infinities are counted at their ends, and only finite values narrowed.
    """
    spark = df.sparkSession
    long = _long_values(df, list(wanted))
    result: dict[tuple[str, int], float] = {}
    unbounded = [c for c in wanted if math.isinf(stats[c]["min"]) or math.isinf(stats[c]["max"])]
    if unbounded:
        finite_stats = _moments(df, unbounded, finite_only=True)
        below = df.agg(*[F.count_if(F.col(c) == float("-inf")).alias(c) for c in unbounded]).first()
        wanted, stats = dict(wanted), {**stats, **finite_stats}
        for c in unbounded:
            n = finite_stats[c]["count"]
            inner = []
            for r in wanted[c]:
                if below[c] <= r < below[c] + n:
                    inner.append(r)
                else:
                    result[(c, r)] = float("-inf") if r < below[c] else float("inf")
            wanted[c] = inner
    skipped = {c: below[c] for c in unbounded}
    # target -> [column, rank within interval, lo, hi]
    pending = {}
    for c, ranks in wanted.items():
        for r in set(ranks):
            if stats[c]["min"] == stats[c]["max"]:
                result[(c, r)] = stats[c]["min"]
            else:
                pending[(c, r)] = [c, r - skipped.get(c, 0), stats[c]["min"], stats[c]["max"]]
    while pending:
        ids = list(pending)
        targets = spark.createDataFrame(
            [(i, pending[t][0], float(pending[t][2]), float(pending[t][3])) for i, t in enumerate(ids)],
            "target long, column_name string, lo double, hi double",
        )
        inside = long.join(F.broadcast(targets), "column_name").filter(
            (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
        )
        width = (F.col("hi") - F.col("lo")) / F.lit(bins)
        b = F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
        hist = inside.groupBy("target", b.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax")
        ).collect()
        per_target: dict[int, list] = {}
        for row in hist:
            per_target.setdefault(row["target"], []).append(row)
        small = []
        for i, t in enumerate(ids):
            col, rank, _, _ = pending[t]
            below = 0
            for row in sorted(per_target.get(i, []), key=lambda r: r["bin"]):
                if below + row["n"] > rank:
                    rank -= below
                    if row["vmin"] == row["vmax"]:
                        result[t] = row["vmin"]
                        del pending[t]
                    elif row["n"] <= collect_limit:
                        pending[t] = [col, rank, row["vmin"], row["vmax"]]
                        small.append(t)
                    elif [row["vmin"], row["vmax"]] == pending[t][2:]:
                        raise ArithmeticError(f"the values of {col} cannot be told apart between {row['vmin']} and {row['vmax']}")
                    else:
                        pending[t] = [col, rank, row["vmin"], row["vmax"]]
                    break
                below += row["n"]
        if small:
            result.update(_finish_small(long, {t: pending.pop(t) for t in small}))
    return result


def _finish_small(long: DataFrame, targets: dict) -> dict:
    """Pick the exact values of targets whose interval holds few values, in one job:
    each target's values are ranked inside its own interval by a window over
    that interval only (bounded by the collect limit)."""
    spark = long.sparkSession
    ids = list(targets)
    table = spark.createDataFrame(
        [(i, targets[t][0], int(targets[t][1]), float(targets[t][2]), float(targets[t][3])) for i, t in enumerate(ids)],
        "target long, column_name string, rank long, lo double, hi double",
    )
    inside = long.join(F.broadcast(table), "column_name").filter(
        (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    )
    ranked = inside.withColumn(
        "_r", F.row_number().over(Window.partitionBy("target").orderBy("value")) - 1
    ).filter(F.col("_r") == F.col("rank"))
    picked = {r["target"]: r["value"] for r in ranked.select("target", "value").collect()}
    return {t: picked[i] for i, t in enumerate(ids)}


def _interpolate(lo: float, hi: float, frac: float) -> float:
    if frac == 0 or lo == hi:
        return lo
    return lo + (hi - lo) * frac


def describe(df: DataFrame, columns: list[str], approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column, skipping NULL and NaN.

    Exact quartiles interpolate linearly at position q(count - 1) of the
    sorted values. With ``approximate`` they are ``percentile_approx`` values
    (rank error at most count/accuracy), computed in the same single pass.
    """
    spark = df.sparkSession
    stats = _moments(df, columns)
    quartiles: dict[str, list] = {}
    if approximate:
        aggs = [
            F.percentile_approx(nan_to_null(c, df.schema[c].dataType).cast("double"), list(QUARTILES), accuracy).alias(c)
            for c in columns
        ]
        row = df.agg(*aggs).collect()[0]
        quartiles = {c: list(row[c]) if row[c] is not None else [None] * 3 for c in columns}
    else:
        wanted = {}
        for c in columns:
            n = stats[c]["count"]
            if n:
                wanted[c] = sorted({r for q in QUARTILES for r in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))})
        values = exact_order_statistics(df, wanted, stats) if wanted else {}
        for c in columns:
            n = stats[c]["count"]
            if not n:
                quartiles[c] = [None] * 3
                continue
            qs = []
            for q in QUARTILES:
                pos = q * (n - 1)
                lo, hi = math.floor(pos), math.ceil(pos)
                qs.append(_interpolate(values[(c, lo)], values[(c, hi)], pos - lo))
            quartiles[c] = qs
    rows = [
        (c, int(stats[c]["count"]), stats[c]["mean"], stats[c]["std"], stats[c]["min"], *quartiles[c], stats[c]["max"])
        for c in columns
    ]
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType())] + [
        T.StructField(name, T.DoubleType()) for name in DESCRIBE_COLUMNS[2:]
    ])
    return spark.createDataFrame(rows, schema)


def histogram(df: DataFrame, columns: list[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms of the finite values of each column.

    Bins span min to max, half-open except the last; a constant column spans
    value +- 0.5; empty bins are kept with count 0. Rows:
    ``(column_name, bin, bin_lo, bin_hi, count)``.
    """
    spark = df.sparkSession
    stats = _moments(df, columns, finite_only=True)
    edges = {}
    for c in columns:
        lo, hi = stats[c]["min"], stats[c]["max"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (lo, (hi - lo) / bins)
    grid = spark.createDataFrame(
        [(c, i, lo + i * step, lo + (i + 1) * step) for c, (lo, step) in edges.items() for i in range(bins)],
        "column_name string, bin int, bin_lo double, bin_hi double",
    )
    if not edges:
        return grid.withColumn("count", F.lit(0).cast("bigint"))
    entries = []
    for c, (lo, step) in edges.items():
        x = finite(nan_to_null(c, df.schema[c].dataType).cast("double"))
        entries.append(F.struct(F.lit(c).alias("column_name"), _bin_of(x, lo, step, bins).alias("bin")))
    counts = (
        df.select(F.inline(F.array(*entries)))
        .filter(F.col("bin").isNotNull())
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select("column_name", "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def _bin_of(x: Column, lo: float, step: float, bins: int) -> Column:
    """Bin index with edges lo + i*step: e_i <= x < e_(i+1), the last bin closed."""
    lo_l, step_l = F.lit(lo), F.lit(step)
    b0 = F.least(F.floor((x - lo_l) / step_l), F.lit(bins - 1))
    b1 = F.when(x < lo_l + b0 * step_l, b0 - 1).otherwise(b0)
    b2 = F.when((b1 < bins - 1) & (x >= lo_l + (b1 + 1) * step_l), b1 + 1).otherwise(b1)
    # least() skips NULL, so a missing value must not reach it.
    return F.when(x.isNotNull(), b2.cast("int"))


def _kernel_sums(params: dict[str, tuple]):
    """``mapInPandas`` function: per partition, the weighted Gaussian kernel sums of its
    distinct values at every grid point, vectorised with NumPy in bounded chunks."""

    def run(batches):
        grids = {c: (np.asarray(grid), h) for c, (_, h, grid, _) in params.items()}
        sums = {c: np.zeros(len(g)) for c, (g, _) in grids.items()}
        for pdf in batches:
            for c, part in pdf.groupby("column_name"):
                grid, h = grids[c]
                values = part["value"].to_numpy(dtype=float)
                weights = part["w"].to_numpy(dtype=float)
                for i in range(0, len(values), 4096):
                    z = (grid[None, :] - values[i:i + 4096, None]) / h
                    sums[c] += (weights[i:i + 4096, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        rows = [(c, k, float(v)) for c, arr in sums.items() for k, v in enumerate(arr)]
        yield pd.DataFrame(rows, columns=["column_name", "point", "kernel_sum"])

    return run


def density(df: DataFrame, columns: list[str], points: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density of each column's finite values on an even grid.

    Bandwidth is Scott's rule, ``h = std_samp * n^(-1/5)``; the grid runs from
    min to max in ``points`` steps. ``curve`` is the density on the count scale
    of a ``hist_bins``-bin histogram. Equal values are grouped first (a
    shuffle of distinct values with their counts); each task then adds up the
    kernels of its values at every grid point with NumPy and emits one partial
    sum per grid point, so only ``points`` rows per task reach the final sum.
    A column with fewer than two values or no spread has no rows.
    """
    spark = df.sparkSession
    stats = _moments(df, columns, finite_only=True)
    params = {}
    for c in columns:
        s = stats[c]
        if s["count"] is None or s["count"] < 2 or s["min"] == s["max"] or not s["std"]:
            continue
        n = float(s["count"])
        lo, hi = s["min"], s["max"]
        params[c] = (n, s["std"] * n ** (-1 / 5), [lo + k * (hi - lo) / (points - 1) for k in range(points)],
                     (hi - lo) / hist_bins)
    schema = "column_name string, point int, x double, density double, curve double"
    if not params:
        return spark.createDataFrame([], schema)
    values = (
        _long_values(df, list(params), finite_only=True)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    partial = values.mapInPandas(_kernel_sums(params), "column_name string, point int, kernel_sum double")
    sums = {(r["column_name"], r["point"]): r["kernel_sum"]
            for r in partial.groupBy("column_name", "point").agg(F.sum("kernel_sum").alias("kernel_sum")).collect()}
    rows = []
    norm = math.sqrt(2 * math.pi)
    for c, (n, h, grid, binw) in params.items():
        for k, x in enumerate(grid):
            d = sums.get((c, k), 0.0) / (n * h * norm)
            rows.append((c, k, x, d, d * n * binw))
    return spark.createDataFrame(rows, schema)


def describe_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """``count, unique, top, freq`` of each text column, values compared exactly as stored.

    Ties for ``top`` go to the smallest value by code points. A column of
    NULLs has counts 0 and no top value. Each value is counted before any
    comparison, so a common value is reduced within the tasks.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = cells.groupBy("column_name", "value").agg(F.count("value").alias("n"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("less"), "value")))
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count("value").alias("unique"), best.alias("best")
    ).select("column_name", "count", "unique", F.col("best.value").alias("top"), (-F.col("best.less")).alias("freq"))


def correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair, pairwise-complete, in long form.

    NULL when fewer than two complete pairs or either side is constant over
    them. Computed once per unordered pair in one aggregate (central moments,
    numerically stable), then mirrored, so the result is exactly symmetric.
    """
    spark = df.sparkSession
    vals = {c: nan_to_null(c, df.schema[c].dataType).cast("double") for c in columns}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [
            F.regr_count(vals[b], vals[a]).alias(f"n{i}"),
            F.regr_sxx(vals[b], vals[a]).alias(f"sxx{i}"),
            F.regr_syy(vals[b], vals[a]).alias(f"syy{i}"),
            F.regr_sxy(vals[b], vals[a]).alias(f"sxy{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, (a, b) in enumerate(pairs):
        n, sxx, syy, sxy = row[f"n{i}"], row[f"sxx{i}"], row[f"syy{i}"], row[f"sxy{i}"]
        if n is None or n < 2 or not sxx or not syy or not all(map(math.isfinite, (sxx, syy, sxy))):
            r = None
        elif a == b:
            r = 1.0
        else:
            r = max(-1.0, min(1.0, sxy / math.sqrt(sxx) / math.sqrt(syy)))
        out.append((a, b, r))
        if a != b:
            out.append((b, a, r))
    order = {c: i for i, c in enumerate(columns)}
    out.sort(key=lambda t: (order[t[0]], order[t[1]]))
    return spark.createDataFrame(out, "column_a string, column_b string, corr double")
