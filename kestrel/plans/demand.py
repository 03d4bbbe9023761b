"""Demand-history jobs: profile, clean, number, featurise and split the training table.

``demand_history`` is the model's training table; ``units_sold``, its last
column, is the target. Profiling jobs count every stored row (a re-ingested
copy counts each time, as the raw table is what gets profiled); jobs that
feed training use distinct observations (copies share ``obs_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import profile, summaries
from kestrel.operators.prepare import drop_missing, features_and_label as to_features, hash_split, number_rows, preview
from kestrel.session import run_dir
from kestrel.sources.tables import DEMAND_COLUMNS, read_table

NUMERIC = ["obs_id", "store_id", "product_id", "price", "competitor_price", "stock_level", "weekday", "units_sold"]
MEASURES = ["price", "competitor_price", "stock_level", "units_sold"]
FEATURES = ["price", "competitor_price", "promo", "stock_level", "weekday"]
LABEL = "units_sold"
KEY = "obs_id"
SEED = 42


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_history").select(*DEMAND_COLUMNS)


def distinct_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observations with no missing cell."""
    return drop_missing(demand(spark, data_dir)).distinct()


def mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shelf price as the single feature ``mean_column``."""
    return profile.column_mean(demand(spark, data_dir), "price")


def describe_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column, exact quartiles."""
    return profile.describe(demand(spark, data_dir), NUMERIC)


def describe_demand_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles in a single pass."""
    return profile.describe(demand(spark, data_dir), NUMERIC, approximate=True)


def describe_demand_by_date_range(spark: SparkSession, data_dir: str, days: int = 28, summaries_path: str | None = None) -> DataFrame:
    """Summary statistics of the measures over the ``days`` calendar days that end with each observed day.

    Every stored row counts. The table is read once, for daily summaries in
    a new folder (``summaries_path``); the ranges are answered from these.
    """
    path = summaries_path or run_dir(spark, "daily_summaries")
    summaries.add_summaries(demand(spark, data_dir), "obs_date", MEASURES, path)
    stored = summaries.read_summaries(spark, path)
    ranges = stored.select(F.date_sub("day", days - 1).alias("range_start"), F.col("day").alias("range_end"))
    return summaries.describe_ranges(stored, ranges).drop("range_start")


def clean_then_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics after dropping incomplete rows (copies stay)."""
    return profile.describe(drop_missing(demand(spark, data_dir)), NUMERIC)


def missing_counts_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column, listing only columns that have any."""
    return profile.missing_counts(demand(spark, data_dir))


def histogram_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of price."""
    return profile.histogram(demand(spark, data_dir), ["price"]).drop("column_name")


def density_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curve of price on 200 grid points."""
    return profile.density(demand(spark, data_dir), ["price"]).drop("column_name")


def histogram_demand_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of all four measures in one pass."""
    return profile.histogram(demand(spark, data_dir), MEASURES)


def density_demand_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves of all four measures."""
    return profile.density(demand(spark, data_dir), MEASURES)


def correlation_matrix_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, long form."""
    return profile.correlation(demand(spark, data_dir), NUMERIC)


def preview_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five observations with the smallest ``obs_id``."""
    return preview(demand(spark, data_dir), [KEY], 5)


def validate_complete_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the table has no missing cell, and how many rows have one."""
    return profile.validate_complete(demand(spark, data_dir))


def drop_missing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing cell, unchanged (copies stay)."""
    return drop_missing(demand(spark, data_dir))


def number_rows_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows numbered densely from 0 in ``obs_id`` order."""
    kept = drop_missing(demand(spark, data_dir)).select(KEY)
    return number_rows(kept, [KEY]).select("row_index", KEY)


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature array and label of each distinct complete observation."""
    return to_features(distinct_complete(spark, data_dir), FEATURES, LABEL, [KEY])


def split_train_validation(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded exact 80/20 split of the distinct complete observations."""
    return hash_split(distinct_complete(spark, data_dir).select(KEY), [KEY], 0.2, seed)


def explore_demand_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exploration report: preview, statistics, missing counts, histogram with
    density curve, and correlation matrix, each written to ``<out>/<part>``.

    Returns one long table ``(part, column_a, column_b, item, value)`` holding
    every number of the report (the preview is written, not returned).
    """
    out = out_dir or run_dir(spark, "explore_demand_history")
    table = demand(spark, data_dir)
    parts = {
        "preview": preview(table, [KEY], 5),
        "describe": profile.describe(table, NUMERIC),
        "missing": profile.missing_counts(table),
        "histogram": profile.histogram(table, MEASURES),
        "density": profile.density(table, MEASURES),
        "correlation": profile.correlation(table, NUMERIC),
    }
    for name, part in parts.items():
        part.write.mode("overwrite").parquet(f"{out}/{name}")
    read = {name: spark.read.parquet(f"{out}/{name}") for name in parts}
    stats = read["describe"].unpivot(
        ["column_name"], profile.DESCRIBE_COLUMNS[1:], "item", "value"
    ).select(F.lit("describe").alias("part"), F.col("column_name").alias("column_a"),
             F.lit(None).cast("string").alias("column_b"), "item", F.col("value").cast("double"))
    missing = read["missing"].select(F.lit("missing").alias("part"), F.col("column_name").alias("column_a"),
                                     F.lit(None).cast("string").alias("column_b"), F.lit("missing").alias("item"),
                                     F.col("missing").cast("double").alias("value"))
    hist = read["histogram"].select(F.lit("histogram").alias("part"), F.col("column_name").alias("column_a"),
                                    F.lit(None).cast("string").alias("column_b"),
                                    F.concat(F.lit("bin_"), F.col("bin").cast("string")).alias("item"),
                                    F.col("count").cast("double").alias("value"))
    dens = read["density"].select(F.lit("density").alias("part"), F.col("column_name").alias("column_a"),
                                  F.lit(None).cast("string").alias("column_b"),
                                  F.concat(F.lit("curve_"), F.col("point").cast("string")).alias("item"),
                                  F.col("curve").alias("value"))
    corr = read["correlation"].select(F.lit("correlation").alias("part"), "column_a", "column_b",
                                      F.lit("corr").alias("item"), F.col("corr").alias("value"))
    return stats.unionByName(missing).unionByName(hist).unionByName(dens).unionByName(corr)


# Reference SQL (DuckDB dialect) stating what the demand jobs return.
def _clean(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


def _describe_sql(source: str) -> str:
    parts = []
    for c in NUMERIC:
        v = _clean(c)
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("price", "competitor_price", "units_sold") else "")
    for c in DEMAND_COLUMNS
)

MEAN_PRICE_SQL = f"SELECT avg({_clean('price')}) AS mean_column FROM demand_history"

DESCRIBE_DEMAND_SQL = _describe_sql("demand_history")

CLEAN_THEN_DESCRIBE_SQL = _describe_sql(f"(SELECT * FROM demand_history WHERE {_COMPLETE})")

MISSING_COUNTS_DEMAND_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("price", "competitor_price", "units_sold") else "")
    + ") AS missing FROM demand_history"
    for c in DEMAND_COLUMNS
) + "\n) WHERE missing > 0"


def _histogram_sql(columns: list[str], with_name: bool) -> str:
    parts = []
    for c in columns:
        v = _finite(c)
        parts.append(f"""SELECT '{c}' AS column_name, x FROM (SELECT {v} AS x FROM demand_history) WHERE x IS NOT NULL""")
    vals = "\nUNION ALL\n".join(parts)
    name = "column_name, " if with_name else ""
    return f"""WITH vals AS ({vals}),
raw AS (SELECT column_name, min(x) AS mn, max(x) AS mx FROM vals GROUP BY column_name),
edges AS (SELECT column_name,
                 CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                 ((CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END) - (CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END)) / 30 AS step
          FROM raw),
b0 AS (SELECT v.column_name, x, lo, step, least(floor((x - lo) / step), 29) AS b FROM vals v JOIN edges e USING (column_name)),
b1 AS (SELECT column_name, x, lo, step, CASE WHEN x < lo + b * step THEN b - 1 ELSE b END AS b FROM b0),
b2 AS (SELECT column_name, CAST(CASE WHEN b < 29 AND x >= lo + (b + 1) * step THEN b + 1 ELSE b END AS INTEGER) AS bin FROM b1),
counts AS (SELECT column_name, bin, count(*) AS n FROM b2 GROUP BY ALL),
grid AS (SELECT column_name, CAST(i AS INTEGER) AS bin, lo + i * step AS bin_lo, lo + (i + 1) * step AS bin_hi
         FROM edges, range(30) t(i))
SELECT {name}g.bin, g.bin_lo, g.bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c USING (column_name, bin)"""


def _density_sql(columns: list[str], with_name: bool) -> str:
    parts = []
    for c in columns:
        v = _finite(c)
        parts.append(f"""SELECT '{c}' AS column_name, x FROM (SELECT {v} AS x FROM demand_history) WHERE x IS NOT NULL""")
    vals = "\nUNION ALL\n".join(parts)
    name = "column_name, " if with_name else ""
    return f"""WITH vals AS ({vals}),
st AS (SELECT column_name, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx
       FROM vals GROUP BY column_name HAVING count(*) >= 2 AND min(x) < max(x)),
grid AS (SELECT column_name, CAST(k AS INTEGER) AS point, mn + k * (mx - mn) / 199 AS gx, n,
                sd * pow(n, -0.2) AS h, (mx - mn) / 30 AS binw FROM st, range(200) t(k)),
ksum AS (SELECT g.column_name, g.point, g.gx, g.n, g.h, g.binw,
                sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) AS s
         FROM grid g JOIN vals v USING (column_name)
         GROUP BY g.column_name, g.point, g.gx, g.n, g.h, g.binw),
dens AS (SELECT column_name, point, gx, n, binw, s / (n * h * sqrt(2 * pi())) AS density FROM ksum)
SELECT {name}point, gx AS x, density, density * n * binw AS curve FROM dens"""


def _correlation_sql(columns: list[str], table: str) -> str:
    parts = []
    for a in columns:
        for b in columns:
            x, y = _clean(a), _clean(b)
            sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
            val = "1.0" if a == b else f"greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy})))"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN regr_count({y}, {x}) >= 2 "
                f"AND {sxx} > 0 AND {syy} > 0 THEN {val} END AS corr FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


HISTOGRAM_PRICE_SQL = _histogram_sql(["price"], with_name=False)
HISTOGRAM_DEMAND_MEASURES_SQL = _histogram_sql(MEASURES, with_name=True)
DENSITY_PRICE_SQL = _density_sql(["price"], with_name=False)
DENSITY_DEMAND_MEASURES_SQL = _density_sql(MEASURES, with_name=True)
CORRELATION_MATRIX_DEMAND_SQL = _correlation_sql(NUMERIC, "demand_history")

PREVIEW_DEMAND_SQL = "SELECT * FROM demand_history ORDER BY obs_id LIMIT 5"

VALIDATE_COMPLETE_DEMAND_SQL = f"""SELECT count(*) FILTER (WHERE NOT ({_COMPLETE})) = 0 AS valid,
       count(*) FILTER (WHERE NOT ({_COMPLETE})) AS rows_with_missing FROM demand_history"""

DROP_MISSING_DEMAND_SQL = f"SELECT * FROM demand_history WHERE {_COMPLETE}"

NUMBER_ROWS_DEMAND_SQL = f"""SELECT row_number() OVER (ORDER BY obs_id) - 1 AS row_index, obs_id
FROM demand_history WHERE {_COMPLETE}"""

_DISTINCT_COMPLETE = f"(SELECT DISTINCT * FROM demand_history WHERE {_COMPLETE})"

FEATURES_AND_LABEL_SQL = f"""SELECT obs_id,
       [CAST(price AS DOUBLE), CAST(competitor_price AS DOUBLE), CAST(promo AS DOUBLE),
        CAST(stock_level AS DOUBLE), CAST(weekday AS DOUBLE)] AS features,
       CAST(units_sold AS DOUBLE) AS label
FROM {_DISTINCT_COMPLETE}"""

SPLIT_TRAIN_VALIDATION_SQL = f"""WITH d AS (SELECT obs_id, md5('42|' || obs_id) AS h FROM {_DISTINCT_COMPLETE}),
r AS (SELECT obs_id, row_number() OVER (ORDER BY h, obs_id) AS rn, count(*) OVER () AS n FROM d)
SELECT obs_id, CASE WHEN rn <= ceil(n * 0.2) THEN 'validation' ELSE 'train' END AS split FROM r"""
