"""Replaying the forecast and shipment rules over past sales.

The replay shows what the rules would have led to: sales lost for lack of stock, and
stock left lying.  Each pair's history becomes one row per plan week with seven daily
counts, a window over the five weeks before gives the forecast of that time, and one
``aggregate`` expression walks a pair's days in order, carrying the stock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.boxes import ceil_div, int_div
from shelfplan.functions.dates import THURSDAY, parse_date, thursday_on_or_before
from shelfplan.operators.dimensions import product_capacity
from shelfplan.operators.forecast import HISTORY_DAYS

PAIR = ["product_id", "branch_id"]
_SUMS = ["shipped_boxes", "actual_units", "lost_units", "short_days", "stock_days"]


def _plan_week(day: _dt.date) -> _dt.date:
    return day - _dt.timedelta(days=(day.weekday() - THURSDAY) % 7)


def weekly_counts(valid_sale: DataFrame, first_week: _dt.date, last_week: _dt.date) -> DataFrame:
    """(pair, week, a0..a6): valid counts by day for every plan week from a pair's first to ``last_week``.

    Weeks without a sale are filled in with nulls.  Rows dated outside the range keep
    their pair in the result but add no count.
    """
    week = F.least(F.greatest(thursday_on_or_before(F.col("sale_date")), F.lit(first_week)), F.lit(last_week))
    offset = F.datediff("sale_date", "week")
    weeks = valid_sale.withColumn("week", week).groupBy(*PAIR, "week").agg(
        *[F.max(F.when(offset == i, F.col("sale_count").cast("long"))).alias(f"a{i}") for i in range(7)])
    following = F.lead("week", 1, last_week + _dt.timedelta(days=7)).over(Window.partitionBy(*PAIR).orderBy("week"))
    filled = weeks.withColumn("_next", following).withColumn(
        "_week", F.explode(F.sequence("week", F.date_sub("_next", 7), F.expr("interval 7 days"))))
    return filled.select(*PAIR, F.col("_week").alias("week"),
                         *[F.when(F.col("_week") == F.col("week"), F.col(f"a{i}")).alias(f"a{i}") for i in range(7)])


def _step(state: Column, day: Column, capacity: Column) -> Column:
    need = day["demand"] - state["stock"]
    boxes = F.when(need > 0, ceil_div(need, capacity)).otherwise(F.lit(0)).cast("long")
    filled = state["stock"] + boxes * capacity
    left = filled - day["actual"]
    lost, stock = F.greatest(F.lit(0).cast("long"), -left), F.greatest(F.lit(0).cast("long"), left)
    added = [boxes, day["actual"], lost, (left < 0).cast("long"), stock]
    return F.struct(*[(state[name] + value).alias(name) for name, value in zip(_SUMS, added)], stock.alias("stock"))


def replenishment_replay(valid_sale: DataFrame, product: DataFrame, box_type: DataFrame, first_day: object,
                         last_day: object, cover: int = 3) -> DataFrame:
    """Totals per pair of a replay from ``first_day`` to ``last_day``, starting without stock.

    Every day, boxes are shipped so that stock covers the forecast of ``cover`` days;
    the forecast is the one that was current then, made on the latest Thursday from the
    35 days before.  Pairs whose product has no known, positive box capacity are left out.
    """
    first, last = parse_date(first_day), parse_date(last_day)
    if first > last or cover < 1:
        raise ValueError("the replay needs at least one day, and a cover of at least one day")
    history = _plan_week(first) - _dt.timedelta(days=HISTORY_DAYS)
    capacity = product_capacity(product, box_type).where("count_of_units > 0").select(
        "product_id", F.col("count_of_units").cast("long").alias("_capacity"))
    weeks = weekly_counts(valid_sale, history, _plan_week(last)).join(capacity, "product_id")
    before = Window.partitionBy(*PAIR).orderBy("week").rowsBetween(-(HISTORY_DAYS // 7), -1)
    sold = [F.when(F.col(f"a{i}") != 0, F.col(f"a{i}")) for i in range(7)]
    means = weeks.select("*", *[
        F.when(F.count(x).over(before) > 0, int_div(F.sum(x).over(before), F.count(x).over(before))).otherwise(0).alias(f"m{i}")
        for i, x in enumerate(sold)])
    days = F.array(*[
        F.struct(F.date_add("week", i).alias("day"),
                 sum((F.col(f"m{(i + k) % 7}") for k in range(1, cover)), F.col(f"m{i}")).alias("demand"),
                 F.coalesce(f"a{i}", F.lit(0)).cast("long").alias("actual"))
        for i in range(7)])
    histories = means.select(*PAIR, "_capacity", days.alias("days")).groupBy(*PAIR).agg(
        F.first("_capacity").alias("_capacity"), F.sort_array(F.flatten(F.collect_list("days"))).alias("days"))
    start = F.struct(*[F.lit(0).cast("long").alias(name) for name in [*_SUMS, "stock"]])
    replayed = F.aggregate(F.filter("days", lambda d: d["day"].between(F.lit(first), F.lit(last))), start,
                           lambda state, day: _step(state, day, F.col("_capacity")))
    return histories.select(*PAIR, replayed.alias("_sums")).select(
        *PAIR, *[F.col(f"_sums.{name}").alias(name) for name in _SUMS])
