"""Moving surplus stock to stores that are about to run short."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.dates import plan_days
from shelfplan.operators.shipments import horizon_demand
from shelfplan.operators.stock import stock_on_hand

PAIR = ["product_id", "branch_id"]


def match_surplus(balances: DataFrame) -> DataFrame:
    """(product_id, from_branch_id, to_branch_id, units) from one ``balance`` per product and store.

    A positive balance is surplus, a negative one need.  Of each product, the surplus
    units stand in a line by store, the largest surplus first, and the needed units
    likewise; ties go to the smaller ``branch_id``.  The n-th surplus unit fills the n-th
    needed one.  The ends of all stores' stretches cut both lines into pieces that lie in
    one giving and one receiving store, so sorting the ends replaces a join of stores.
    """
    gives = F.col("balance") > 0
    line = Window.partitionBy("product_id", "gives").orderBy(F.desc("units"), "branch_id")
    ends = Window.partitionBy("product_id").orderBy("end", "gives")
    onward = ends.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stretches = (
        balances.where("balance <> 0").repartition("product_id")
        .select(*PAIR, gives.alias("gives"), F.abs("balance").cast("long").alias("units"))
        .withColumn("end", F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    pieces = stretches.select(
        "product_id",
        F.first(F.when(F.col("gives"), F.col("branch_id")), ignorenulls=True).over(onward).alias("from_branch_id"),
        F.first(F.when(~F.col("gives"), F.col("branch_id")), ignorenulls=True).over(onward).alias("to_branch_id"),
        (F.col("end") - F.lag("end", 1, 0).over(ends)).alias("units"),
    )
    return pieces.where("units > 0 and from_branch_id is not null and to_branch_id is not null")


def stock_transfer_plan(valid_plan: DataFrame, kept_snapshots: DataFrame, valid_sale: DataFrame, first_day: object,
                        day_count: int = 3) -> DataFrame:
    """Transfers that even out stock before ``first_day``, for the planned sales of ``day_count`` days.

    Only pairs with a plan for those days take part.  Per product, the units moved equal
    the smaller of total surplus and total need, and no store gives more than its surplus.
    """
    first, _ = plan_days(first_day, day_count)
    demand = horizon_demand(valid_plan, first, day_count)
    stock = stock_on_hand(kept_snapshots, valid_sale, first - _dt.timedelta(days=1)).select(*PAIR, "stock_count")
    balance = F.coalesce("stock_count", F.lit(0)) - F.greatest(F.coalesce("demand_count", F.lit(0)), F.lit(0))
    return match_surplus(demand.join(stock, PAIR, "left").select(*PAIR, balance.alias("balance")))
