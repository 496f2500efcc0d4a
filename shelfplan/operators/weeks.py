"""Sales of each product and store by plan week, with the five weeks before in reach of a window.

The history window of the forecast is five whole weeks, so a row per week with seven
daily counts serves every plan week, and no sale row is copied into several windows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.boxes import int_div
from shelfplan.functions.dates import thursday_on_or_before
from shelfplan.operators.forecast import HISTORY_DAYS

PAIR = ["product_id", "branch_id"]


def _five_before(value: Column) -> Column:
    return value.over(Window.partitionBy(*PAIR).orderBy("week").rowsBetween(-(HISTORY_DAYS // 7), -1))


def known_weeks(valid_sale: DataFrame, first_week: _dt.date, last_week: _dt.date) -> DataFrame:
    """(pair, week, a0..a6, recent): valid counts by day for the weeks from a pair's first to ``last_week``.

    Weeks start on Thursdays; those without a sale are filled in with nulls.  ``recent``
    tells whether any valid row, of whatever count, lies in the five weeks before.
    """
    rows = valid_sale.where(F.col("sale_date").between(F.lit(first_week), F.lit(last_week + _dt.timedelta(days=6))))
    rows = rows.withColumn("week", thursday_on_or_before(F.col("sale_date")))
    offset = F.datediff("sale_date", "week")
    counts = [f"a{i}" for i in range(7)]
    weeks = rows.groupBy(*PAIR, "week").agg(
        *[F.max(F.when(offset == i, F.col("sale_count").cast("long"))).alias(name) for i, name in enumerate(counts)])
    following = F.lead("week", 1, last_week + _dt.timedelta(days=7)).over(Window.partitionBy(*PAIR).orderBy("week"))
    filled = weeks.withColumn("_next", following).withColumn(
        "_week", F.explode(F.sequence("week", F.date_sub("_next", 7), F.expr("interval 7 days"))))
    own = F.col("_week") == F.col("week")
    return filled.select(*PAIR, F.col("_week").alias("week"), *[F.when(own, F.col(name)).alias(name) for name in counts],
                         F.when(own, True).alias("_sent")).withColumn("recent", _five_before(F.count("_sent")) > 0).drop("_sent")


def before(summary: Callable[[Column], Column], day: int) -> Column:
    """``summary`` of the non-zero counts on weekday ``day`` (0 = Thursday) in the five weeks before."""
    count = F.col(f"a{day}")
    return _five_before(summary(F.when(count != 0, count)))


def truncated_mean_before(day: int) -> Column:
    """The weekly forecast for weekday ``day``: the truncated mean, 0 without sales."""
    return F.coalesce(int_div(before(F.sum, day), F.nullif(before(F.count, day), F.lit(0))), F.lit(0))
