"""How demand responds to prices: elasticity by product, and the weeks around each price change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.missing import finite
from kestrel.sources.tables import read_table

DAYS_AROUND = 7

PRICE_ELASTICITY_SQL = """WITH d AS (SELECT DISTINCT obs_id, product_id, price, units_sold FROM demand_history
  WHERE isfinite(price) AND isfinite(units_sold) AND price > 0 AND units_sold > 0)
SELECT product_id, count(*) AS n_observations,
       CASE WHEN min(price) < max(price) THEN regr_slope(ln(units_sold), ln(price)) END AS elasticity
FROM d GROUP BY product_id"""

PRICE_CHANGE_EFFECT_SQL = """WITH c AS (SELECT product_id, valid_from, max(change_id) AS change_id, arg_max(struct_pack(p := list_price), change_id).p AS new_price
  FROM price_history GROUP BY ALL),
o AS (SELECT *, lag(new_price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price, CAST(valid_from AS DATE) AS day FROM c),
u AS (SELECT DISTINCT obs_id, product_id, obs_date, units_sold FROM demand_history WHERE units_sold IS NOT NULL AND NOT isnan(units_sold))
SELECT change_id, o.product_id, valid_from, old_price, new_price,
       count(*) FILTER (obs_date < day) AS n_before, avg(units_sold) FILTER (obs_date < day) AS units_before,
       count(*) FILTER (obs_date > day) AS n_after, avg(units_sold) FILTER (obs_date > day) AS units_after
FROM o LEFT JOIN u ON u.product_id = o.product_id AND obs_date BETWEEN day - 7 AND day + 7 GROUP BY ALL"""


def price_elasticity_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of the logarithm of units sold on that of the price, over each product's observations.

    Only finite prices and units above zero count. Without two different
    prices there is no slope.
    """
    rows = read_table(spark, data_dir, "demand_history").select("obs_id", "product_id", finite(F.col("price")).alias("price"),
                                                                finite(F.col("units_sold")).alias("units"))
    slope = F.regr_slope(F.log("units"), F.log("price"))
    return rows.where("price > 0 and units > 0").distinct().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_observations"), F.when(F.min("price") < F.max("price"), slope).alias("elasticity"))


def price_change_effect(spark: SparkSession, data_dir: str, days: int = DAYS_AROUND) -> DataFrame:
    """Mean units sold in the days before and after each change of a list price, the day itself left out.

    Of changes at the same time the last counts. Units are summed by product
    and day first, so a change meets a few rows, however many stores there are.
    """
    changes = read_table(spark, data_dir, "price_history").groupBy("product_id", "valid_from").agg(F.max(F.struct("change_id", "list_price")).alias("last"))
    previous = F.lag("last.list_price").over(Window.partitionBy("product_id").orderBy("valid_from"))
    changes = changes.select("last.change_id", "product_id", "valid_from", previous.alias("old_price"), F.col("last.list_price").alias("new_price"))
    sold = read_table(spark, data_dir, "demand_history").select("obs_id", "product_id", "obs_date", "units_sold")
    daily = sold.where("units_sold is not null and not isnan(units_sold)").distinct().groupBy("product_id", "obs_date").agg(
        F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("n"))
    offsets = F.array(*[F.lit(d) for d in range(-days, days + 1) if d])
    around = changes.withColumn("offset", F.explode(offsets)).withColumn("obs_date", F.date_add(F.to_date("valid_from"), F.col("offset")))
    side = lambda before, value: F.sum(F.when(F.col("offset") < 0 if before else F.col("offset") > 0, F.col(value)))
    columns = ["change_id", "product_id", "valid_from", "old_price", "new_price"]
    sums = around.join(daily, ["product_id", "obs_date"], "left").groupBy(columns).agg(
        *[F.coalesce(side(b, "n"), F.lit(0)).alias(f"n_{name}") for b, name in ((True, "before"), (False, "after"))],
        *[side(b, "units").alias(name) for b, name in ((True, "before"), (False, "after"))])
    mean = lambda name: F.try_divide(F.col(name), F.col(f"n_{name}")).alias(f"units_{name}")
    return sums.select(*columns, "n_before", mean("before"), "n_after", mean("after"))
