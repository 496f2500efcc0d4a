"""Whole boxes to ship: boxes = ceiling((planned demand - stock) / box capacity).

Demand is the valid plan summed over the days a delivery must cover, stock is
the estimate at the end of the day before those days, and capacity is the
units per box of the product's box type.  Pairs whose product or box type is
unknown drop; a surplus ships 0 boxes; an unknown capacity gives NULL boxes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.boxes import boxes_for_need
from shelfplan.functions.dates import parse_date, plan_days
from shelfplan.operators.dimensions import product_capacity
from shelfplan.operators.filters import filter_scope
from shelfplan.operators.stock import stock_on_hand

PAIR = ["product_id", "branch_id"]


def horizon_demand(valid_plan: DataFrame, first_day: object, day_count: int) -> DataFrame:
    """Planned units per pair over ``first_day``..``first_day + day_count - 1``."""
    first, last = plan_days(first_day, day_count)
    rows = valid_plan.where(F.col("sale_plan_date").between(F.lit(first), F.lit(last)))
    return rows.groupBy(*PAIR).agg(
        F.sum(F.col("sale_plan_count").cast("long")).alias("demand_count"),
        F.count(F.lit(1)).alias("plan_days"),
    )


def round_to_boxes(df: DataFrame, need_col: str, capacity_col: str, out_col: str = "boxes") -> DataFrame:
    """Add ``out_col``: whole boxes for every row's need (see ``boxes_for_need``)."""
    return df.withColumn(out_col, boxes_for_need(F.col(need_col), F.col(capacity_col)))


def shipment_plan(valid_plan: DataFrame, kept_snapshots: DataFrame, valid_sale: DataFrame, product: DataFrame,
                  box_type: DataFrame, first_day: object, day_count: int = 3, product_id: int | None = None,
                  branch_id: int | None = None, lead_days: int = 1, stock: DataFrame | None = None) -> DataFrame:
    """Boxes to ship per pair for the delivery covering ``day_count`` days from ``first_day``.

    Stock is taken at the end of ``first_day - 1``; the shipment is dated
    ``first_day - lead_days``.  Returns the load_plan columns plus
    demand_count, stock_count and need_count.

    ``stock`` (product_id, branch_id, stock_count at the end of
    ``first_day - 1``) may be passed in, for example from the running stock
    estimate that the streaming job keeps; otherwise it is computed from the
    snapshots and the full sale history.
    """
    first, _ = plan_days(first_day, day_count)
    as_of = first - _dt.timedelta(days=1)
    load_date = first - _dt.timedelta(days=int(lead_days))
    demand = horizon_demand(filter_scope(valid_plan, product_id, branch_id), first, day_count)
    if stock is None:
        stock = stock_on_hand(
            filter_scope(kept_snapshots, product_id, branch_id), filter_scope(valid_sale, product_id, branch_id), as_of
        )
    stock = stock.select(*PAIR, "stock_count")
    capacity = product_capacity(product, box_type).select("product_id", "count_of_units")
    joined = demand.join(stock, PAIR, "left").join(capacity, "product_id", "inner")
    stock_count = F.coalesce(F.col("stock_count"), F.lit(0).cast("long"))
    need = F.col("demand_count") - stock_count
    return joined.select(
        *PAIR,
        F.lit(load_date).alias("load_plan_date"),
        boxes_for_need(need, F.col("count_of_units")).alias("load_plan_box_count"),
        "demand_count",
        stock_count.alias("stock_count"),
        need.alias("need_count"),
    )


def multi_day_schedule(valid_plan: DataFrame, kept_snapshots: DataFrame, valid_sale: DataFrame, product: DataFrame,
                       box_type: DataFrame, first_day: object, days: int = 3, cover: int = 3) -> DataFrame:
    """Shipments for ``days`` consecutive days, each covering ``cover`` days of plan.

    Each day's shipped units and planned sales carry into the next day's
    stock: stock_(k+1) = max(0, stock_k + boxes_k * c - plan(d_k)).  The
    recursion runs per pair inside one ``aggregate`` expression over an array
    of the pair's daily plan, so it stays in the JVM for any number of days.
    """
    first = parse_date(first_day)
    days, cover = int(days), int(cover)
    if days < 1 or cover < 1:
        raise ValueError("days and cover must be at least 1")
    span = days + cover - 1
    last = first + _dt.timedelta(days=span - 1)
    rows = valid_plan.where(F.col("sale_plan_date").between(F.lit(first), F.lit(last)))
    offset = F.datediff(F.col("sale_plan_date"), F.lit(first))
    plans = rows.groupBy(*PAIR).agg(
        *[F.sum(F.when(offset == i, F.col("sale_plan_count").cast("long"))).alias(f"p{i}") for i in range(span)]
    )
    capacity = product_capacity(product, box_type).select("product_id", "count_of_units")
    as_of = first - _dt.timedelta(days=1)
    stock = stock_on_hand(kept_snapshots, valid_sale, as_of).select(*PAIR, "stock_count")
    base = (
        plans.join(capacity, "product_id", "inner")
        .where(F.col("count_of_units") > 0)
        .join(stock, PAIR, "left")
        .select(
            *PAIR,
            F.col("count_of_units").cast("long").alias("_c"),
            F.coalesce(F.col("stock_count"), F.lit(0).cast("long")).alias("_stock0"),
            F.array(*[F.coalesce(F.col(f"p{i}"), F.lit(0).cast("long")) for i in range(span)]).alias("_plan"),
        )
    )
    plan = F.col("_plan")
    cap = F.col("_c")

    def step(acc, k):
        stock_k = acc["stock"]
        demand = F.aggregate(F.slice(plan, k + 1, cover), F.lit(0).cast("long"), lambda s, x: s + x)
        need = demand - stock_k
        boxes = F.when(need <= 0, F.lit(0).cast("long")).otherwise(
            F.call_function("div", need, cap) + F.when(need % cap > 0, 1).otherwise(0)
        )
        after = F.greatest(F.lit(0).cast("long"), stock_k + boxes * cap - F.element_at(plan, k + 1))
        row = F.struct(k.alias("k"), stock_k.alias("stock"), demand.alias("demand"), boxes.alias("boxes"))
        return F.struct(after.alias("stock"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    start = F.struct(
        F.col("_stock0").alias("stock"),
        F.array().cast("array<struct<k:int,stock:bigint,demand:bigint,boxes:bigint>>").alias("rows"),
    )
    steps = F.aggregate(F.sequence(F.lit(0), F.lit(days - 1)), start, step)
    out = base.select(*PAIR, F.explode(steps["rows"]).alias("_r"))
    return out.select(
        *PAIR,
        F.date_add(F.lit(as_of), F.col("_r.k")).alias("load_plan_date"),
        F.col("_r.stock").alias("stock_count"),
        F.col("_r.demand").alias("demand_count"),
        F.col("_r.boxes").cast("int").alias("load_plan_box_count"),
    )


def _shipments_with_cover(valid_load: DataFrame, valid_plan: DataFrame, kept_snapshots: DataFrame,
                          valid_sale: DataFrame, product: DataFrame, box_type: DataFrame,
                          day_count: int) -> DataFrame:
    """Valid shipments with the demand of the days they cover, stock at their date and box capacity.

    For a shipment dated d the delivery covers d + 1 .. d + ``day_count`` and
    stock is taken at the end of d.  Stock for all shipment dates comes from
    one daily stock pass over their date range, and each plan row is spread to
    the shipment dates whose horizon holds it, so no range join is needed.
    Columns: the key, stored_boxes, _demand (NULL without a plan row in the
    horizon), stock_count and count_of_units (NULL when unknown).
    """
    from shelfplan.operators.analytics import date_bounds
    from shelfplan.operators.stock import daily_stock

    n = int(day_count)
    if n < 1:
        raise ValueError(f"day_count must be at least 1, got {day_count!r}")
    lo, hi = date_bounds(valid_load, "load_plan_date")
    if lo is None:  # no shipments: any day gives no rows
        lo = hi = _dt.date(2000, 1, 1)
    shipped = valid_load.select(*PAIR).distinct()
    loads = valid_load.select(*PAIR, "load_plan_date", F.col("load_plan_box_count").alias("stored_boxes"))
    stock = daily_stock(
        kept_snapshots.join(shipped, PAIR, "left_semi"), valid_sale.join(shipped, PAIR, "left_semi"), lo, hi
    ).select(
        *PAIR, F.col("stock_date").alias("load_plan_date"), "stock_count"
    )
    plans = valid_plan.where(F.col("sale_plan_date").between(F.lit(lo + _dt.timedelta(days=1)),
                                                            F.lit(hi + _dt.timedelta(days=n))))
    first_ship = F.greatest(F.date_sub(F.col("sale_plan_date"), n), F.lit(lo))
    last_ship = F.least(F.date_sub(F.col("sale_plan_date"), 1), F.lit(hi))
    spread = plans.where(first_ship <= last_ship).select(
        *PAIR, F.col("sale_plan_count").cast("long").alias("_p"),
        F.explode(F.sequence(first_ship, last_ship)).alias("load_plan_date"),
    )
    demand = spread.groupBy(*PAIR, "load_plan_date").agg(F.sum("_p").alias("_demand"))
    capacity = product_capacity(product, box_type).select("product_id", "count_of_units")
    joined = (
        loads.join(demand, PAIR + ["load_plan_date"], "left")
        .join(stock, PAIR + ["load_plan_date"], "left")
        .join(capacity, "product_id", "left")
    )
    return joined.withColumn("stock_count", F.coalesce(F.col("stock_count"), F.lit(0).cast("long")))


def shipment_recompute_diff(valid_load: DataFrame, valid_plan: DataFrame, kept_snapshots: DataFrame,
                            valid_sale: DataFrame, product: DataFrame, box_type: DataFrame,
                            day_count: int = 3) -> DataFrame:
    """Stored shipments whose box count differs from a recomputation from stored plans and stock.

    The recomputed count is NULL when the pair has no plan row in the horizon
    or its box capacity is unknown, 0 when the need is not positive, else the
    ceiling of need / capacity.
    """
    rows = _shipments_with_cover(valid_load, valid_plan, kept_snapshots, valid_sale, product, box_type, day_count)
    need = F.col("_demand") - F.col("stock_count")
    recomputed = F.when(F.col("_demand").isNull() | F.col("count_of_units").isNull(), F.lit(None).cast("int")).otherwise(
        boxes_for_need(need, F.col("count_of_units"), zero_need_is_surplus=True)
    )
    out = rows.select(*PAIR, "load_plan_date", "stored_boxes", recomputed.alias("recomputed_boxes"))
    return out.where(F.col("recomputed_boxes").isNull() | (F.col("recomputed_boxes") != F.col("stored_boxes")))


def shipment_fill_rate(valid_load: DataFrame, valid_plan: DataFrame, kept_snapshots: DataFrame,
                       valid_sale: DataFrame, product: DataFrame, box_type: DataFrame,
                       day_count: int = 3) -> DataFrame:
    """Per store and shipment date, the share of the covered days' planned demand that stock plus the shipment meets.

    Over stored shipments of products with a known capacity and a plan in the
    horizon: demand_units, covered_units = sum over pairs of
    min(demand, stock + boxes * capacity), short_units = demand - covered,
    fill_rate = covered / demand (NULL when demand is 0).
    """
    rows = _shipments_with_cover(valid_load, valid_plan, kept_snapshots, valid_sale, product, box_type, day_count)
    usable = rows.where(F.col("_demand").isNotNull() & F.col("count_of_units").isNotNull())
    supply = F.col("stock_count") + F.col("stored_boxes").cast("long") * F.col("count_of_units").cast("long")
    grouped = usable.groupBy("branch_id", "load_plan_date").agg(
        F.sum("_demand").alias("demand_units"), F.sum(F.least(F.col("_demand"), supply)).alias("covered_units")
    )
    return grouped.select(
        "branch_id", "load_plan_date", "demand_units", "covered_units",
        (F.col("demand_units") - F.col("covered_units")).alias("short_units"),
        F.when(F.col("demand_units") != 0, F.col("covered_units") / F.col("demand_units")).alias("fill_rate"),
    )
