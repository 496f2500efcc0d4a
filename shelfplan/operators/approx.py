"""Distinct series per day (estimated), sales quantiles and best-selling products.

Each starts with an aggregate that is reduced before the shuffle, so a hot day
or product does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.dates import iso_weekday

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_active_series(valid_sale: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of product-store pairs with a sale on each day."""
    selling = valid_sale.where(F.col("sale_count") > 0)
    pair = F.xxhash64("product_id", "branch_id")
    return selling.groupBy("sale_date").agg(F.approx_count_distinct(pair, rsd).cast("double").alias("active_series"))


def approx_sales_quantiles(valid_sale: DataFrame) -> DataFrame:
    """Median and 90th percentile of non-zero daily sales per product and ISO weekday.

    Sales repeat a few small counts, so rows are first counted per value; the smallest value
    whose running total reaches the wanted rank is then exact, without a sketch.
    """
    group = ["product_id", "dw"]
    rows = valid_sale.where(F.col("sale_count").isNotNull() & (F.col("sale_count") != 0))
    values = rows.groupBy("product_id", iso_weekday(F.col("sale_date")).alias("dw"), "sale_count").agg(
        F.count(F.lit(1)).alias("_rows"))
    upward = Window.partitionBy(*group).orderBy("sale_count")
    ranked = values.withColumn("_upto", F.sum("_rows").over(upward)).withColumn(
        "n", F.sum("_rows").over(Window.partitionBy(*group)))
    return ranked.groupBy(*group, "n").agg(
        F.min(F.when(F.col("_upto") * 2 >= F.col("n"), F.col("sale_count"))).alias("p50"),
        F.min(F.when(F.col("_upto") * 10 >= F.col("n") * 9, F.col("sale_count"))).alias("p90"),
    )


def top_products_by_share(valid_sale: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products whose units are at least ``min_share`` of all units, with their units.

    Product totals are exact (one grouped sum with partial aggregation), so
    the estimate carries no error.  They are staged in the shared work folder;
    the grand total is then one scalar summed from that small copy, so the
    sales are read once and no task sees more than its share of products.
    """
    from shelfplan.sources.store import stage

    per_product = valid_sale.groupBy("product_id").agg(F.sum(F.col("sale_count").cast("long")).alias("_u"))
    staged = stage(per_product, valid_sale.sparkSession, "product-units")
    total = staged.agg(F.sum("_u")).first()[0] or 0
    heavy = staged.where(F.col("_u") >= F.lit(float(min_share) * float(total)))
    return heavy.select("product_id", F.col("_u").cast("double").alias("units_estimate"))
