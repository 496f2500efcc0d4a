"""Demand on days when the shelf went empty.

Sales of a sold-out day only say that demand was at least so high.  The estimate is the
mean of the Poisson distribution under which all days together, sold out or not, are
likeliest.  At that mean m the units sold on normal days and the excess expected of
sold-out days add up to m for every normal day:

    sum of normal days + sum over sold-out days of (E[X | X >= c] - m) = m * normal days

with c the units sold on a sold-out day.  The left side minus the right one falls, ever
more slowly, as m grows.  Newton's method started at the plain mean, which is too low,
therefore climbs to the solution without passing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.dates import iso_weekday

PAIR = ["product_id", "branch_id"]
_STEPS = 12


def _excess(count: Column, mean: Column) -> Column:
    """(value, slope) of E[X | X >= count] - mean for a Poisson variable with ``mean`` > 0.

    That is count / S with S = P(X >= count) / P(X = count), a sum of positive terms, each
    mean / (count + j) times the one before.  Twelve deviations below the mean it is 0.
    """
    far = mean - count > F.sqrt(mean) * 12 + 12
    terms = F.sequence(F.lit(1), (F.greatest(F.lit(0.0), mean - count) * 2 + F.sqrt(mean) * 8 + 20).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"), F.lit(0.0).alias("slope"))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] * mean / (count + j)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"), (state["slope"] + term * j).alias("slope"))

    near = F.aggregate(terms, start, add, lambda s: F.struct(
        (count / s["sum"]).alias("value"), (-count / s["sum"] * (s["slope"] / s["sum"]) / mean).alias("slope")))
    return F.when(far, F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("slope"))).otherwise(near)


def likeliest_mean(normal_days: Column, normal_units: Column, sold_out: Column) -> Column:
    """Poisson mean from ``normal_days`` with ``normal_units`` in total and an array of the units sold on sold-out days.

    0 if no unit was sold; null if every day is sold out, since then no mean is likeliest.
    """
    sold = F.aggregate(sold_out, normal_units.cast("double"), lambda total, c: total + c)
    counts = F.filter(sold_out, lambda c: c > 0)  # the excess of a day without sales is 0

    def step(mean: Column, _: Column) -> Column:
        start = F.struct((normal_units - normal_days * mean).alias("value"), (-normal_days).cast("double").alias("slope"))
        at = F.aggregate(F.transform(counts, lambda c: _excess(c, mean)), start, lambda total, e: F.struct(
            (total["value"] + e["value"]).alias("value"), (total["slope"] + e["slope"]).alias("slope")))
        return F.transform(F.array(at), lambda f: mean - f["value"] / f["slope"])[0]

    plain = sold / (normal_days + F.size(sold_out))
    climbed = F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), plain, step)
    return F.when(sold == 0, 0.0).when(normal_days == 0, None).when(F.size(counts) == 0, normal_units / normal_days).otherwise(climbed)


def sold_out_demand(valid_sale: DataFrame, kept_snapshots: DataFrame) -> DataFrame:
    """Mean sales and estimated mean demand per pair and ISO weekday, over days with a known, non-negative count.

    A day is sold out if the stock count at its end found nothing left.
    """
    empty = kept_snapshots.where("remain_count <= 0").select(*PAIR, F.col("remain_date").alias("sale_date"), F.lit(True).alias("_empty"))
    days = valid_sale.where("sale_count >= 0").join(empty, [*PAIR, "sale_date"], "left")
    count, ended = F.col("sale_count").cast("double"), F.col("_empty").isNotNull()
    groups = days.groupBy(*PAIR, iso_weekday(F.col("sale_date")).alias("dw")).agg(
        F.count(F.lit(1)).alias("days"), F.count("_empty").alias("sold_out_days"), F.avg("sale_count").alias("mean_sold"),
        F.coalesce(F.sum(F.when(~ended, count)), F.lit(0.0)).alias("_units"),
        F.collect_list(F.when(ended, count)).alias("_sold_out"))  # at most one value per week
    mean = likeliest_mean((F.col("days") - F.col("sold_out_days")).cast("double"), F.col("_units"), F.col("_sold_out"))
    return groups.withColumn("mean_demand", F.greatest(mean, F.when(mean.isNotNull(), F.col("mean_sold")))).drop("_units", "_sold_out")
