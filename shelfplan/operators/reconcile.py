"""Forecasts of single product-store pairs that add up to what products and stores sell.

Iterative proportional fitting: each pair's forecast is scaled by a factor of its product
and one of its store.  In turn, the products' factors are set so that their totals fit,
then the stores'.  Only one number per store passes from one turn to the next; the pairs
stay where they are, partitioned by product.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.dates import parse_date
from shelfplan.operators.forecast import HISTORY_DAYS, history_window, week_days, weekday_aggregates, weekday_means
from shelfplan.session import ensure_checkpoint_dir

PAIR = ["product_id", "branch_id"]
_TURNS = 4


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _product_factors(pairs: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the stores' factors, and those of the products that make the products' totals fit."""
    product = Window.partitionBy("product_id")
    return pairs.join(stores, "branch_id").withColumn(
        "by_product", F.sum("total").over(product) / F.sum(F.col("planned") * F.col("by_store")).over(product))


def fit_factors(pairs: DataFrame, tolerance: float = 1e-5, most_rounds: int = 100) -> DataFrame:
    """``pairs`` (product_id, branch_id, planned > 0, total > 0) with factors ``by_product`` and ``by_store``.

    planned * by_product * by_store adds up to the sum of ``total`` for every product, and
    for every store within ``tolerance`` of it.
    """
    stores = pairs.select("branch_id", F.lit(1.0).alias("by_store")).distinct()
    for _ in range(most_rounds):
        for _ in range(_TURNS):
            fitted = F.sum(F.col("planned") * F.col("by_product"))
            stores = _product_factors(pairs, stores).groupBy("branch_id").agg(
                (F.sum("total") / fitted).alias("by_store"),
                F.abs(fitted * F.first("by_store") / F.sum("total") - 1).alias("off"))
        stores = stores.checkpoint()
        off = stores.agg(F.max("off")).first()[0]
        stores = stores.drop("off")
        if off is None or off <= tolerance:
            return _product_factors(pairs, stores)
    raise RuntimeError(f"store totals are still off by a share of {off} after {most_rounds * _TURNS} turns")


def reconciled_forecast(valid_sale: DataFrame, first_plan_day: object) -> DataFrame:
    """The week from ``first_plan_day``, scaled to the mean weekly sales of every product and store.

    Pairs with a sale in the 35 days before take part; ``planned_count`` is the truncated
    mean of the weekday, as in the weekly forecast, but over positive counts only.
    """
    day = parse_date(first_plan_day)
    ensure_checkpoint_dir(valid_sale.sparkSession)
    rows = history_window(valid_sale, day, day - _dt.timedelta(days=HISTORY_DAYS)).where("sale_count > 0")
    profile = rows.groupBy(*PAIR).agg(
        *weekday_aggregates(F.col("sale_date"), F.col("sale_count")), (F.sum("sale_count") / (HISTORY_DAYS // 7)).alias("total"))
    means = weekday_means()
    pairs = profile.select(*PAIR, means.alias("means"), _total(means).alias("planned"), "total").repartition("product_id").checkpoint()
    factor = F.col("by_product") * F.col("by_store")
    days = fit_factors(pairs).select(*PAIR, "means", factor.alias("factor"), F.explode(week_days(F.lit(day))).alias("sale_plan_date"))
    planned = F.element_at("means", F.weekday("sale_plan_date") + 1).cast("int")
    return days.select(*PAIR, "sale_plan_date", planned.alias("planned_count"), (planned * F.col("factor")).alias("forecast"))
