"""Weekday sales statistics.

``weekday_sales_stats`` is the per-row analysis query: every non-zero valid
sale row with the mean, minimum and maximum of its product, store and stored
weekday.  ``sales_summary`` is the grouped form, one row per product, store and
ISO weekday, and is what the forecast is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.boxes import truncated_mean
from shelfplan.functions.dates import iso_weekday
from shelfplan.operators.filters import filter_date_range, filter_nonzero_sales, filter_scope


def weekday_sales_stats(valid_sale: DataFrame, product_id: int | None = None, branch_id: int | None = None,
                        dw: int | None = None) -> DataFrame:
    """Non-zero valid sales with their weekday mean, minimum and maximum.

    Groups are product, store and the weekday as stored (NULL forms its own
    group).  The mean is ``sum div count``, truncated toward zero.  Sorted by
    sale date descending, then product, store and weekday.
    """
    rows = filter_scope(filter_nonzero_sales(valid_sale), product_id, branch_id, dw)
    group = Window.partitionBy("product_id", "branch_id", "dw")
    total = F.sum(F.col("sale_count").cast("long")).over(group)
    days = F.count("sale_count").over(group)
    out = rows.select(
        "product_id", "branch_id", "sale_date", "dw", "sale_count", "loaded_at",
        truncated_mean(total, days).alias("avg_dw_count"),
        F.min("sale_count").over(group).alias("min_dw_count"),
        F.max("sale_count").over(group).alias("max_dw_count"),
    )
    return out.orderBy(F.col("sale_date").desc(), "product_id", "branch_id", "dw")


def sales_summary(valid_sale: DataFrame, start: object = None, end: object = None) -> DataFrame:
    """Non-zero valid sales per product, store and ISO weekday within ``start``..``end``."""
    rows = filter_date_range(filter_nonzero_sales(valid_sale), "sale_date", start, end)
    grouped = rows.groupBy("product_id", "branch_id", iso_weekday(F.col("sale_date")).alias("dw")).agg(
        F.count("sale_count").alias("sale_days"),
        F.sum(F.col("sale_count").cast("long")).alias("total_count"),
        F.min("sale_count").alias("min_dw_count"),
        F.max("sale_count").alias("max_dw_count"),
    )
    return grouped.select(
        "product_id", "branch_id", "dw", "sale_days", "total_count",
        truncated_mean(F.col("total_count"), F.col("sale_days")).alias("avg_dw_count"),
        "min_dw_count", "max_dw_count",
    )
