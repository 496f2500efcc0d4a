"""First deliveries of newly opened stores, planned from what the other stores sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.boxes import boxes_for_need, truncated_mean
from shelfplan.operators.dimensions import product_capacity
from shelfplan.operators.forecast import HISTORY_DAYS

_WEEKS = HISTORY_DAYS // 7


def new_store_assortment(valid_sale: DataFrame) -> DataFrame:
    """(branch_id, product_id, opened): the products that each new store sold in its first 35 days.

    A store opens on its earliest sale date, and is new if the chain's history began at
    least 35 days before.  A product's earliest date in a store tells whether it belongs.
    """
    pairs = valid_sale.groupBy("product_id", "branch_id").agg(F.min("sale_date").alias("_first"))
    stores = pairs.groupBy("branch_id").agg(F.min("_first").alias("opened"))
    begin = stores.agg(F.min("opened")).first()[0]
    new = stores.where(F.col("opened") >= F.date_add(F.lit(begin).cast("date"), HISTORY_DAYS))
    return pairs.join(new, "branch_id").where(F.col("_first") < F.date_add("opened", HISTORY_DAYS)).drop("_first")


def chain_demand(valid_sale: DataFrame, openings: DataFrame, day_count: int) -> DataFrame:
    """(product_id, opened, demand_count): forecast units over ``day_count`` days from ``opened``.

    A day's forecast is the truncated mean of the non-zero sales of all stores on the
    same weekday of the five weeks before ``opened``, or 0 without any.  Sales are
    summed per product and day first, and each opening looks up just the days it needs.
    """
    sold = valid_sale.where("sale_count <> 0").groupBy("product_id", "sale_date").agg(
        F.sum(F.col("sale_count").cast("long")).alias("units"), F.count(F.lit(1)).alias("sales"))
    weekdays = min(day_count, 7)
    needed = (
        openings.select("product_id", "opened").distinct()
        .withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(weekdays - 1))))
        .withColumn("_week", F.explode(F.sequence(F.lit(1), F.lit(_WEEKS))))
        .withColumn("sale_date", F.date_add("opened", F.col("_day") - 7 * F.col("_week")))
    )
    means = needed.join(sold, ["product_id", "sale_date"], "left").groupBy("product_id", "opened", "_day").agg(
        F.coalesce(truncated_mean(F.sum("units"), F.coalesce(F.sum("sales"), F.lit(0))), F.lit(0)).cast("long").alias("_mean"))
    times = F.floor((F.lit(day_count - 1) - F.col("_day")) / 7) + 1  # how often the weekday comes up
    return means.groupBy("product_id", "opened").agg(F.sum(F.col("_mean") * times).cast("long").alias("demand_count"))


def new_store_first_delivery(valid_sale: DataFrame, product: DataFrame, box_type: DataFrame, day_count: int = 3) -> DataFrame:
    """Boxes that each new store needs on the day before it opens, to cover its first ``day_count`` days.

    What the new store sells later decides only which products it carries, never how
    many boxes it gets.  Products without a known, positive box capacity are left out.
    """
    if day_count < 1:
        raise ValueError(f"day_count must be at least 1, got {day_count!r}")
    capacity = product_capacity(product, box_type).where("count_of_units > 0").select("product_id", "count_of_units")
    listed = new_store_assortment(valid_sale).join(capacity, "product_id")
    return listed.join(chain_demand(valid_sale, listed, day_count), ["product_id", "opened"]).select(
        "branch_id", "product_id", F.date_sub("opened", 1).alias("load_plan_date"), "demand_count",
        boxes_for_need(F.col("demand_count"), F.col("count_of_units")).alias("load_plan_box_count"))
