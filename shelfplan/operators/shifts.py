"""Days on which the sales of a product in a store had lastingly moved to another level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["product_id", "branch_id"]
_ALERT = "array<struct<alert_date:date,direction:string,baseline_mean:double>>"


def demand_shift_alerts(valid_sale: DataFrame, baseline: int = 28, slack: float = 0.5, limit: float = 15.0) -> DataFrame:
    """Alerts of a two-sided cumulative sum over the known counts of each pair, in date order.

    The first ``baseline`` counts give a mean and a standard deviation (at least 1).  From
    then on, two sums collect how many deviations a count lies above or below the mean,
    less ``slack`` each day, and never fall below 0.  The day on which one exceeds
    ``limit`` raises an alert, and the next count begins a new baseline.  A pair's counts
    are at most one per day, so one task walks them in a single expression.
    """
    days = valid_sale.where("sale_count is not null").groupBy(*PAIR).agg(
        F.sort_array(F.collect_list(F.struct("sale_date", F.col("sale_count").cast("long").alias("x")))).alias("days"))
    zero, none = F.lit(0).cast("long"), F.array().cast(_ALERT)
    start = F.struct(zero.alias("n"), zero.alias("sum"), zero.alias("squares"), F.lit(0.0).alias("up"), F.lit(0.0).alias("down"), none.alias("alerts"))

    def step(state: Column, day: Column) -> Column:
        learning = state["n"] < baseline
        mean = state["sum"] / baseline
        deviation = F.greatest(F.lit(1.0), F.sqrt((state["squares"] * baseline - state["sum"] * state["sum"]).cast("double")) / baseline)
        distance = (day["x"] - mean) / deviation
        up = F.when(learning, 0.0).otherwise(F.greatest(F.lit(0.0), state["up"] + distance - slack))
        down = F.when(learning, 0.0).otherwise(F.greatest(F.lit(0.0), state["down"] - distance - slack))
        alarm = (up > limit) | (down > limit)
        alert = F.struct(day["sale_date"].alias("alert_date"), F.when(up > limit, "up").otherwise("down").alias("direction"), mean.alias("baseline_mean"))
        return F.struct(
            F.when(alarm, 0).when(learning, state["n"] + 1).otherwise(state["n"]).cast("long").alias("n"),
            F.when(alarm, 0).when(learning, state["sum"] + day["x"]).otherwise(state["sum"]).cast("long").alias("sum"),
            F.when(alarm, 0).when(learning, state["squares"] + day["x"] * day["x"]).otherwise(state["squares"]).cast("long").alias("squares"),
            F.when(alarm, 0.0).otherwise(up).alias("up"), F.when(alarm, 0.0).otherwise(down).alias("down"),
            F.when(alarm, F.concat(state["alerts"], F.array(alert))).otherwise(state["alerts"]).cast(_ALERT).alias("alerts"))

    found = days.where(F.size("days") > baseline).select(*PAIR, F.explode(F.aggregate("days", start, step)["alerts"]).alias("alert"))
    return found.select(*PAIR, "alert.*")
