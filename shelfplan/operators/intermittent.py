"""Forecasts for products that sell only now and then.

The size of a sale day and the gap between sale days are smoothed apart; a day's forecast
is their ratio.  A smoothed value is a weighted sum in which a day's weight depends only
on how many sale days follow it, so one ordered pass numbers the days from the end, and a
plain aggregation adds them up: no list of days is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.dates import parse_date

PAIR = ["product_id", "branch_id"]


def intermittent_forecast(valid_sale: DataFrame, first_plan_day: object, smoothing: float = 0.1,
                          active_days: int = 35) -> DataFrame:
    """Usual size of a sale day, usual days between sale days, and their ratio, from sales before ``first_plan_day``.

    Each sale day after the first moves both values by ``smoothing`` of the way towards its
    own.  Pairs need two sale days, and any row within ``active_days`` before the plan day.
    """
    day = parse_date(first_plan_day)
    history = valid_sale.where(F.col("sale_date") < F.lit(day))
    sells = F.col("sale_count") > 0
    ordered = Window.partitionBy(*PAIR, "_sells").orderBy("sale_date")
    numbered = history.select(*PAIR, "sale_date", "sale_count", F.coalesce(sells, F.lit(False)).alias("_sells")).withColumns({
        "_gap": F.datediff("sale_date", F.lag("sale_date").over(ordered)),
        "_number": F.row_number().over(ordered),
        "_later": F.count(F.lit(1)).over(ordered.rowsBetween(1, Window.unboundedFollowing))})

    def smoothed(value: str, first: int) -> Column:
        """``value`` smoothed from the ``first``-th sale day on, whose own value is the start."""
        weight = F.pow(F.lit(1 - smoothing), F.col("_later")) * F.when(F.col("_number") > first, smoothing).otherwise(1.0)
        return F.sum(F.when(F.col("_sells") & (F.col("_number") >= first), F.col(value) * weight))

    pairs = numbered.groupBy(*PAIR).agg(
        F.count(F.when(F.col("_sells"), 1)).alias("demand_days"), smoothed("sale_count", 1).alias("demand_size"),
        smoothed("_gap", 2).alias("demand_interval"), F.max("sale_date").alias("_last"))
    active = F.col("_last") >= F.lit(day - _dt.timedelta(days=active_days))
    return pairs.where(active & (F.col("demand_days") >= 2)).select(
        *PAIR, "demand_days", "demand_size", "demand_interval", (F.col("demand_size") / F.col("demand_interval")).alias("daily_forecast"))
