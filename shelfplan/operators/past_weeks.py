"""Plan weeks with the daily counts of the weeks before each, for many plan weeks at once.

A history window of whole weeks is made of rows that each hold one week of a pair's
counts, so a sale row is counted once and read by every plan week that follows it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.boxes import truncated_mean

PAIR = ["product_id", "branch_id"]


def past_weeks(valid_sale: DataFrame, week_starts: Sequence[_dt.date], weeks: int) -> DataFrame:
    """One row per plan week and pair with any valid row in the ``weeks`` weeks before it.

    Columns: plan_week_start, the pair, counts (the week's own seven counts) and before1
    (the week before) to before{weeks}: arrays of seven, null for a week without rows.
    ``week_starts`` must lie whole weeks apart.
    """
    starts = sorted(set(week_starts))
    if any((start - starts[0]).days % 7 for start in starts):
        raise ValueError("plan weeks must start on the same weekday")
    first, last = starts[0] - _dt.timedelta(days=7 * weeks), starts[-1] + _dt.timedelta(days=6)
    number = ((last - first).days + 1) // 7
    rows = valid_sale.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
    offset = F.datediff("sale_date", F.lit(first))
    counts = F.array(*[F.max(F.when(offset % 7 == i, F.col("sale_count").cast("long"))) for i in range(7)])
    weekly = rows.groupBy(*PAIR, F.floor(offset / 7).cast("int").alias("_sold")).agg(counts.alias("counts"))
    # Weeks without a row are filled in as long as the last sales are within reach.
    following = F.lead("_sold", 1, number).over(Window.partitionBy(*PAIR).orderBy("_sold"))
    filled = weekly.withColumn("_until", F.least(following - 1, F.col("_sold") + weeks)).withColumn(
        "_week", F.explode(F.sequence("_sold", "_until")))
    in_order = Window.partitionBy(*PAIR).orderBy("_week")
    known = filled.withColumn("counts", F.when(F.col("_week") == F.col("_sold"), F.col("counts")))
    before = [F.lag("counts", k).over(in_order).alias(f"before{k}") for k in range(1, weeks + 1)]
    start = F.date_add(F.lit(first), F.col("_week") * 7)
    return known.select(start.alias("plan_week_start"), *PAIR, "counts", *before).where(
        F.col("plan_week_start").isin(starts) & F.coalesce(*[f"before{k}" for k in range(1, weeks + 1)]).isNotNull())


def counts_before(day: int | Column, weeks: int) -> list[Column]:
    """The counts on plan day ``day`` (from 0) in each of the weeks before, latest first."""
    return [F.col(f"before{k}")[day] for k in range(1, weeks + 1)]


def total(counts: list[Column]) -> Column:
    """Sum of the counts, a missing one being 0."""
    return sum((F.coalesce(count, F.lit(0)) for count in counts), F.lit(0).cast("long"))


def mean_before(day: int | Column, weeks: int) -> Column:
    """The weekly forecast for plan day ``day``: truncated mean of its non-zero counts, 0 without any."""
    counts = counts_before(day, weeks)
    sold = sum((F.when(count != 0, 1).otherwise(0) for count in counts), F.lit(0))
    return F.coalesce(truncated_mean(total(counts), sold), F.lit(0))
