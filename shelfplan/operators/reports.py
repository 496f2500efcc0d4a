"""Reports that list one product's facts side by side with names.

Arms are unioned by name and duplicate rows removed, so equal rows of stores
sharing a name appear once; names are shown as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.dates import plan_days
from shelfplan.operators.dimensions import attach_names, product_capacity
from shelfplan.operators.filters import filter_product

ACTUAL = "actual_sale"
PREDICTED = "predicted_sale"
STOCK = "closing_stock"
LOAD = "planned_load"


def actual_vs_forecast(valid_sale: DataFrame, valid_plan: DataFrame, product: DataFrame, branch: DataFrame,
                       product_id: int) -> DataFrame:
    """Actual daily sales and stored forecasts of one product, ordered by store, weekday, date."""
    actual = attach_names(filter_product(valid_sale, product_id), product, branch).select(
        F.lit(ACTUAL).alias("comment"), "dw", "sale_date", "branch", "product", "sale_count"
    )
    predicted = attach_names(filter_product(valid_plan, product_id), product, branch).select(
        F.lit(PREDICTED).alias("comment"), "dw", F.col("sale_plan_date").alias("sale_date"), "branch", "product",
        F.col("sale_plan_count").alias("sale_count"),
    )
    rows = actual.unionByName(predicted).distinct()
    return rows.orderBy(
        F.col("branch").asc_nulls_first(), F.col("dw").asc_nulls_first(), F.col("sale_date").asc_nulls_first()
    )


def stock_forecast_shipment(valid_remain: DataFrame, valid_plan: DataFrame, valid_load: DataFrame,
                            product: DataFrame, box_type: DataFrame, branch: DataFrame, product_id: int,
                            first_day: object, day_count: int = 3) -> DataFrame:
    """Stock snapshots, forecasts for the delivery days and stored shipments of one product."""
    first, last = plan_days(first_day, day_count)
    stock = attach_names(filter_product(valid_remain, product_id), product, branch).select(
        F.lit(STOCK).alias("comment"), "branch", "product", F.col("remain_date").alias("date"),
        F.col("remain_count").cast("long").alias("count"), F.lit(None).cast("int").alias("box_count"),
    )
    plans = filter_product(valid_plan, product_id).where(F.col("sale_plan_date").between(F.lit(first), F.lit(last)))
    predicted = attach_names(plans, product, branch).select(
        F.lit(PREDICTED).alias("comment"), "branch", "product", F.col("sale_plan_date").alias("date"),
        F.col("sale_plan_count").cast("long").alias("count"), F.lit(None).cast("int").alias("box_count"),
    )
    capacity = product_capacity(product, box_type).select("product_id", "count_of_units")
    loads = filter_product(valid_load, product_id).join(capacity, "product_id", "inner")
    shipped = attach_names(loads, product, branch).select(
        F.lit(LOAD).alias("comment"), "branch", "product", F.col("load_plan_date").alias("date"),
        (F.col("load_plan_box_count").cast("long") * F.col("count_of_units").cast("long")).alias("count"),
        F.col("load_plan_box_count").alias("box_count"),
    )
    rows = stock.unionByName(predicted).unionByName(shipped).distinct()
    return rows.orderBy(F.col("branch").asc_nulls_first(), F.col("comment").asc_nulls_first())
