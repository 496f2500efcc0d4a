"""Sharing scarce warehouse stock among the stores that are due a shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.boxes import int_div


def mean_daily_supply(requests: DataFrame, days: int) -> DataFrame:
    """(product_id, supply): each product's requested boxes per shipment day, rounded down."""
    total = F.sum(F.col("requested_boxes").cast("long"))
    return requests.groupBy("product_id").agg(int_div(total, F.lit(max(days, 1))).alias("supply"))


def allocate_supply(requests: DataFrame, supply: DataFrame) -> DataFrame:
    """Add ``allocated_boxes`` to ``requests`` so that no product ships more than its supply on a day.

    ``requests`` has product_id, branch_id, load_plan_date and requested_boxes (> 0),
    ``supply`` the boxes available of each product on every day; a product without
    supply gets none.  Where supply falls short, a store gets its share in proportion
    to its request, rounded down; the boxes left over go one each to the stores with
    the largest fractions cut off, the smaller ``branch_id`` first.  All shares of a
    product and day have the same denominator, so remainders compare exactly.
    """
    day = Window.partitionBy("product_id", "load_plan_date")
    asked = F.col("requested_boxes").cast("long")
    shares = (
        requests.join(supply, "product_id", "left")
        .withColumn("_supply", F.coalesce("supply", F.lit(0)).cast("long"))
        .withColumn("_total", F.sum(asked).over(day))
        .withColumn("_share", int_div(asked * F.col("_supply"), F.col("_total")))
        .withColumn("_cut", asked * F.col("_supply") % F.col("_total"))
        .withColumn("_left", F.col("_supply") - F.sum("_share").over(day))
        .withColumn("_turn", F.row_number().over(day.orderBy(F.desc("_cut"), "branch_id")))
    )
    scarce = F.col("_share") + (F.col("_turn") <= F.col("_left")).cast("long")
    allocated = F.when(F.col("_supply") >= F.col("_total"), asked).otherwise(scarce)
    return shares.select("product_id", "branch_id", "load_plan_date", "requested_boxes",
                         allocated.cast("int").alias("allocated_boxes"))


def scarce_supply_allocation(valid_load_plan: DataFrame) -> DataFrame:
    """Stored shipments cut to a constant daily supply: what the product's shipments need on an average day."""
    days = valid_load_plan.select("load_plan_date").distinct().count()
    requests = valid_load_plan.where("load_plan_box_count > 0").select(
        "product_id", "branch_id", "load_plan_date", F.col("load_plan_box_count").alias("requested_boxes"))
    return allocate_supply(requests, mean_daily_supply(requests, days))
