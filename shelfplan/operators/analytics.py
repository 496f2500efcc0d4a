"""Sales, plan and shipment analytics over the valid rows.

All of these are grouped aggregations (partial aggregation before the
shuffle) or per-group windows over already aggregated rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.boxes import ceil_div
from shelfplan.functions.dates import (
    iso_weekday,
    monday_on_or_before,
    month_start,
    parse_date,
    thursday_on_or_before,
)
from shelfplan.operators.dimensions import product_capacity
from shelfplan.operators.stock import stock_on_hand

PAIR = ["product_id", "branch_id"]
WEEKDAY_NAMES = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def _units(count: str = "sale_count"):
    return F.col(count).cast("long")


def _between(column: str, start: object, end: object):
    return F.col(column).between(F.lit(parse_date(start)), F.lit(parse_date(end)))


def weekly_sales_totals(valid_sale: DataFrame) -> DataFrame:
    """Units, selling days and rows per pair and Monday-to-Sunday week."""
    grouped = valid_sale.groupBy(*PAIR, monday_on_or_before(F.col("sale_date")).alias("week_start")).agg(
        F.coalesce(F.sum(_units()), F.lit(0).cast("long")).alias("units"),
        F.count(F.when(F.col("sale_count") > 0, 1)).alias("days_sold"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped


def sales_rollup(valid_sale: DataFrame) -> DataFrame:
    """Units per product and month, per product, and in total (a rollup)."""
    rolled = valid_sale.rollup("product_id", month_start(F.col("sale_date")).alias("month")).agg(
        F.sum(_units()).alias("units"), F.grouping_id().alias("_level")
    )
    level = F.when(F.col("_level") == 0, "product_month").when(F.col("_level") == 1, "product").otherwise("all")
    return rolled.select(level.alias("level"), "product_id", "month", "units")


def weekday_sales_pivot(valid_sale: DataFrame) -> DataFrame:
    """Units per pair on each ISO weekday, one column per weekday."""
    weekday = iso_weekday(F.col("sale_date"))
    aggs = [
        F.coalesce(F.sum(F.when(weekday == d, _units())), F.lit(0).cast("long")).alias(name)
        for d, name in enumerate(WEEKDAY_NAMES, start=1)
    ]
    return valid_sale.groupBy(*PAIR).agg(*aggs)


def moving_average_sales(valid_sale: DataFrame, start: object, end: object) -> DataFrame:
    """Trailing 7- and 28-day mean daily units per pair for each day of ``start``..``end``.

    Calendar days without a row count as zero.  Each sale row stands for its own day and
    the days up to the next row that still have it within 28 days; an average is then
    the difference of two running totals.
    """
    first, last = parse_date(start), parse_date(end)
    in_order = Window.partitionBy(*PAIR).orderBy("sale_date")
    rows = valid_sale.where(_between("sale_date", first - _dt.timedelta(days=27), last)).select(
        *PAIR, F.col("sale_date").alias("_sold"), F.coalesce(_units(), F.lit(0).cast("long")).alias("_units"))
    following = F.lead("_sold", 1, last + _dt.timedelta(days=1)).over(Window.partitionBy(*PAIR).orderBy("_sold"))
    until = F.least(F.date_sub(following, 1), F.date_add("_sold", 27))
    days = rows.withColumn("_until", until).withColumn("sale_date", F.explode(F.sequence("_sold", "_until")))
    units = F.when(F.col("sale_date") == F.col("_sold"), F.col("_units")).otherwise(0)
    totals = days.withColumn("_total", F.sum(units).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    def average(length: int) -> Column:
        return (F.col("_total") - F.lag("_total", length, 0).over(in_order)) / float(length)

    return totals.select(*PAIR, "sale_date", average(7).alias("avg_7d"), average(28).alias("avg_28d")).where(F.col("sale_date") >= F.lit(first))


def zero_sale_share(valid_sale: DataFrame) -> DataFrame:
    """Share of days with a recorded zero sale per pair; NULL counts left out."""
    rows = valid_sale.where(F.col("sale_count").isNotNull())
    grouped = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("days"), F.count(F.when(F.col("sale_count") == 0, 1)).alias("zero_days")
    )
    return grouped.withColumn("zero_share", F.col("zero_days") / F.col("days"))


def demand_class(valid_sale: DataFrame, start: object, end: object) -> DataFrame:
    """Smooth, intermittent, erratic or lumpy demand from ADI and CV squared."""
    first, last = parse_date(start), parse_date(end)
    days = (last - first).days + 1
    rows = valid_sale.where(_between("sale_date", first, last) & (F.col("sale_count") > 0))
    grouped = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("demand_days"),
        F.avg(F.col("sale_count").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("sale_count").cast("double")).alias("_sd"),
    )
    adi = F.lit(float(days)) / F.col("demand_days")
    cv2 = F.when(F.col("demand_days") == 1, F.lit(0.0)).otherwise(F.pow(F.col("_sd") / F.col("_mean"), 2))
    out = grouped.select(*PAIR, "demand_days", adi.alias("adi"), cv2.alias("cv2"))
    label = (
        F.when((F.col("adi") < 1.32) & (F.col("cv2") < 0.49), "smooth")
        .when((F.col("adi") >= 1.32) & (F.col("cv2") < 0.49), "intermittent")
        .when((F.col("adi") < 1.32) & (F.col("cv2") >= 0.49), "erratic")
        .otherwise("lumpy")
    )
    return out.withColumn("demand_class", label)


def new_series_detection(valid_sale: DataFrame, first_plan_day: object, history_days: int = 35) -> DataFrame:
    """Pairs whose first sale before the plan day is within the history window."""
    day = parse_date(first_plan_day)
    rows = valid_sale.where(F.col("sale_date") < F.lit(day))
    grouped = rows.groupBy(*PAIR).agg(F.min("sale_date").alias("first_sale_date"), F.count(F.lit(1)).alias("rows"))
    young = grouped.where(F.col("first_sale_date") >= F.lit(day - _dt.timedelta(days=history_days)))
    return young.select(
        *PAIR, "first_sale_date", F.datediff(F.lit(day), F.col("first_sale_date")).cast("int").alias("history_days"),
        "rows",
    )


def assortment_per_branch(valid_sale: DataFrame) -> DataFrame:
    """Distinct products sold and listed per store and calendar week.

    Rows are first reduced to one per store, week and product, so the distinct
    counts are plain counts after a second, much smaller aggregation.
    """
    per_product = valid_sale.groupBy(
        "branch_id", monday_on_or_before(F.col("sale_date")).alias("week_start"), "product_id"
    ).agg(F.max(F.when(F.col("sale_count") > 0, 1).otherwise(0)).alias("_sold"))
    return per_product.groupBy("branch_id", "week_start").agg(
        F.sum("_sold").cast("long").alias("products_sold"), F.count(F.lit(1)).alias("products_listed")
    )


def _top_k(valid_sale: DataFrame, start: object, end: object, group: str, item: str, k: int) -> DataFrame:
    rows = valid_sale.where(_between("sale_date", start, end))
    units = rows.groupBy(*PAIR).agg(F.sum(_units()).alias("units")).where(F.col("units") > 0)
    ranking = Window.partitionBy(group).orderBy(F.col("units").desc(), F.col(item).asc())
    ranked = units.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= int(k))
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), item, "units")


def top_products_per_branch(valid_sale: DataFrame, start: object, end: object, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products per store (ties by product id)."""
    return _top_k(valid_sale, start, end, "branch_id", "product_id", k)


def top_branches_per_product(valid_sale: DataFrame, start: object, end: object, k: int = 5) -> DataFrame:
    """The ``k`` stores selling most of each product (ties by store id)."""
    return _top_k(valid_sale, start, end, "product_id", "branch_id", k)


def date_bounds(df: DataFrame, column: str) -> tuple[_dt.date | None, _dt.date | None]:
    """Smallest and largest value of a date column (one small aggregate)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def plan_vs_actual(valid_plan: DataFrame, valid_sale: DataFrame, last_day: object) -> DataFrame:
    """Valid plan rows dated up to ``last_day`` with ``_plan`` and ``_actual`` units of the same pair and day.

    Sales are first narrowed to the plan rows' date range (one small
    aggregate), which reaches the scan; a missing or null sale counts 0.
    """
    plans = valid_plan.where(F.col("sale_plan_date") <= F.lit(parse_date(last_day)))
    lo, hi = date_bounds(plans, "sale_plan_date")
    actual = valid_sale.select(*PAIR, F.col("sale_date").alias("sale_plan_date"), F.col("sale_count").alias("_act"))
    if lo is not None:
        actual = actual.where(F.col("sale_plan_date").between(F.lit(lo), F.lit(hi)))
    joined = plans.join(actual, PAIR + ["sale_plan_date"], "left")
    return joined.select(
        *PAIR, "sale_plan_date", F.col("sale_plan_count").cast("long").alias("_plan"),
        F.coalesce(F.col("_act").cast("long"), F.lit(0).cast("long")).alias("_actual"),
    )


def _error_aggregates():
    plan, act = F.col("_plan"), F.col("_actual")
    return [
        F.count(F.lit(1)).alias("plan_days"),
        F.sum(plan).alias("planned_units"),
        F.sum(act).alias("actual_units"),
        F.sum(F.abs(plan - act)).alias("abs_error"),
    ]


def forecast_accuracy(valid_plan: DataFrame, valid_sale: DataFrame, last_day: object) -> DataFrame:
    """Stored forecast against actual sales per pair and Thursday plan week, up to ``last_day``."""
    rows = plan_vs_actual(valid_plan, valid_sale, last_day)
    week = thursday_on_or_before(F.col("sale_plan_date")).alias("plan_week_start")
    grouped = rows.groupBy(*PAIR, week).agg(*_error_aggregates())
    return grouped.withColumn("bias", F.col("planned_units") - F.col("actual_units"))


def _with_capacity(valid_load: DataFrame, product: DataFrame, box_type: DataFrame, how: str) -> DataFrame:
    capacity = product_capacity(product, box_type)
    return valid_load.join(capacity, "product_id", how)


def _shipped_units():
    return F.col("load_plan_box_count").cast("long") * F.col("count_of_units").cast("long")


def shipment_volume_by_day(valid_load: DataFrame, product: DataFrame, box_type: DataFrame) -> DataFrame:
    """Boxes, units and non-empty shipments per shipment date and box type."""
    rows = _with_capacity(valid_load, product, box_type, "inner")
    return rows.groupBy("load_plan_date", "box_type_id").agg(
        F.sum(F.col("load_plan_box_count").cast("long")).alias("boxes"),
        F.sum(_shipped_units()).alias("units"),
        F.count(F.when(F.col("load_plan_box_count") > 0, 1)).alias("shipments"),
    )


def shipment_by_branch_day(valid_load: DataFrame, product: DataFrame, box_type: DataFrame) -> DataFrame:
    """Boxes, units and products per store and shipment date (a truck load)."""
    rows = _with_capacity(valid_load, product, box_type, "left")
    return rows.groupBy("branch_id", "load_plan_date").agg(
        F.sum(F.col("load_plan_box_count").cast("long")).alias("boxes"),
        F.coalesce(F.sum(_shipped_units()), F.lit(0).cast("long")).alias("units"),
        # One valid row per product, store and date, so a count is a distinct count.
        F.count(F.when(F.col("load_plan_box_count") > 0, 1)).alias("products"),
    )


def box_type_demand_week(valid_plan: DataFrame, product: DataFrame, box_type: DataFrame) -> DataFrame:
    """Weekly planned units per box type, and whole boxes summed over stores."""
    capacity = product_capacity(product, box_type).where(F.col("count_of_units") > 0)
    rows = valid_plan.join(capacity, "product_id", "inner")
    per_pair = rows.groupBy(
        thursday_on_or_before(F.col("sale_plan_date")).alias("plan_week_start"), "box_type_id", *PAIR
    ).agg(F.sum(F.col("sale_plan_count").cast("long")).alias("_units"), F.first("count_of_units").alias("_c"))
    boxes = F.when(F.col("_units") <= 0, F.lit(0).cast("long")).otherwise(ceil_div(F.col("_units"), F.col("_c")))
    return per_pair.groupBy("plan_week_start", "box_type_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("_units").alias("units"), F.sum(boxes).alias("boxes")
    )


def sell_through(valid_load: DataFrame, valid_sale: DataFrame, product: DataFrame, box_type: DataFrame,
                 start: object, end: object) -> DataFrame:
    """Share of shipped units that sold per pair over ``start``..``end``.

    Shipped and sold units are reduced per pair first and then combined by a
    union and one more grouping, so the large sale side is never joined row
    by row.
    """
    loads = _with_capacity(valid_load.where(_between("load_plan_date", start, end)), product, box_type, "inner")
    shipped = loads.where(F.col("count_of_units").isNotNull()).select(
        *PAIR, _shipped_units().alias("_ship"), F.lit(None).cast("long").alias("_sold")
    )
    sold = valid_sale.where(_between("sale_date", start, end)).select(
        *PAIR, F.lit(None).cast("long").alias("_ship"), _units().alias("_sold")
    )
    grouped = shipped.unionByName(sold).groupBy(*PAIR).agg(
        F.sum("_ship").alias("shipped_units"), F.coalesce(F.sum("_sold"), F.lit(0).cast("long")).alias("sold_units")
    )
    kept = grouped.where(F.col("shipped_units") > 0)
    return kept.withColumn("sell_through", F.col("sold_units") / F.col("shipped_units"))


def branch_week_kpis(valid_plan: DataFrame, valid_sale: DataFrame, valid_load: DataFrame, product: DataFrame,
                     box_type: DataFrame, week_starts: Sequence[_dt.date]) -> DataFrame:
    """Planned, sold and shipped units per store and plan week."""
    starts = sorted(set(week_starts))
    lo, hi = starts[0], starts[-1] + _dt.timedelta(days=6)
    weeks = F.array(*[F.lit(w) for w in starts])

    def tag(df: DataFrame, day: str) -> DataFrame:
        inside = df.where(_between(day, lo, hi))
        week = F.filter(weeks, lambda w: (F.col(day) >= w) & (F.col(day) <= F.date_add(w, 6)))
        return inside.withColumn("plan_week_start", F.element_at(week, 1)).where(F.col("plan_week_start").isNotNull())

    zero = F.lit(None).cast("long")
    planned = tag(valid_plan, "sale_plan_date").select(
        "branch_id", "plan_week_start", F.col("sale_plan_count").cast("long").alias("_p"), zero.alias("_s"),
        zero.alias("_l"),
    )
    sold = tag(valid_sale, "sale_date").select(
        "branch_id", "plan_week_start", zero.alias("_p"), _units().alias("_s"), zero.alias("_l")
    )
    loads = _with_capacity(tag(valid_load, "load_plan_date"), product, box_type, "left")
    shipped = loads.select("branch_id", "plan_week_start", zero.alias("_p"), zero.alias("_s"),
                           _shipped_units().alias("_l"))
    grouped = planned.unionByName(sold).unionByName(shipped).groupBy("branch_id", "plan_week_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(name)
          for c, name in (("_p", "planned_units"), ("_s", "sold_units"), ("_l", "shipped_units"))]
    )
    return grouped


def days_of_cover(kept_snapshots: DataFrame, valid_sale: DataFrame, valid_plan: DataFrame,
                  first_plan_day: object) -> DataFrame:
    """Days the estimated stock lasts at the week's planned daily rate."""
    day = parse_date(first_plan_day)
    week = valid_plan.where(_between("sale_plan_date", day, day + _dt.timedelta(days=6)))
    plans = week.groupBy(*PAIR).agg(F.sum(F.col("sale_plan_count").cast("long")).alias("week_plan"))
    stock = stock_on_hand(kept_snapshots, valid_sale, day - _dt.timedelta(days=1)).select(*PAIR, "stock_count")
    joined = plans.join(stock, PAIR, "left").select(
        *PAIR, F.coalesce(F.col("stock_count"), F.lit(0).cast("long")).alias("stock_count"), "week_plan"
    )
    cover = F.when(F.col("week_plan") != 0, F.col("stock_count") / (F.col("week_plan") / 7.0))
    return joined.withColumn("days_of_cover", cover)


def plan_coverage_gaps(valid_sale: DataFrame, valid_plan: DataFrame, product: DataFrame, box_type: DataFrame,
                       first_plan_day: object, history_days: int = 35) -> DataFrame:
    """Pairs selling recently with no plan for the week, and planned pairs that cannot be shipped."""
    day = parse_date(first_plan_day)
    recent = valid_sale.where(
        _between("sale_date", day - _dt.timedelta(days=history_days), day - _dt.timedelta(days=1))
        & F.col("sale_count").isNotNull() & (F.col("sale_count") != 0)
    ).select(*PAIR).distinct()
    planned = valid_plan.where(_between("sale_plan_date", day, day + _dt.timedelta(days=6))).select(*PAIR).distinct()
    unplanned = recent.join(planned, PAIR, "left_anti").withColumn("gap", F.lit("unplanned"))
    shippable = (
        product_capacity(product, box_type).where(F.col("count_of_units").isNotNull()).select("product_id")
    )
    unshippable = planned.join(shippable, "product_id", "left_anti").withColumn("gap", F.lit("unshippable"))
    return unplanned.unionByName(unshippable).select(*PAIR, "gap")


def stock_reconciliation(kept_snapshots: DataFrame, valid_sale: DataFrame, valid_load: DataFrame, product: DataFrame,
                         box_type: DataFrame, start: object, end: object, lead_days: int = 1) -> DataFrame:
    """Units shipped to each store against the receipts its stock counts imply, to estimate loss.

    Per pair, the span runs from its first to its last kept snapshot within
    ``start``..``end``; implied receipts over the span are
    last_count - first_count + units sold after the first snapshot through the
    last.  Shipments count when they arrive in the span, ``lead_days`` after
    their shipment date, in units of the product's box.  Per store:
    pairs reconciled, units shipped, receipts implied, loss_units = shipped
    minus implied (positive when goods went missing), and loss_share =
    loss_units / shipped_units (null when nothing was shipped).
    """
    first, last = parse_date(start), parse_date(end)
    snaps = kept_snapshots.where(_between("remain_date", first, last))
    spans = snaps.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("remain_date").alias("_from"), F.min_by("remain_count", "remain_date").alias("_from_count"),
        F.max("remain_date").alias("_to"), F.max_by("remain_count", "remain_date").alias("_to_count"),
    ).where(F.col("_n") >= 2)
    sales = valid_sale.where(_between("sale_date", first, last)).select(
        *PAIR, F.col("sale_date").alias("_day"), _units().alias("_sold"), F.lit(None).cast("long").alias("_ship")
    )
    loads = _with_capacity(valid_load, product, box_type, "inner").where(F.col("count_of_units").isNotNull())
    arrivals = loads.select(
        *PAIR, F.date_add(F.col("load_plan_date"), int(lead_days)).alias("_day"),
        F.lit(None).cast("long").alias("_sold"), _shipped_units().alias("_ship"),
    ).where(_between("_day", first, last))
    flows = sales.unionByName(arrivals).join(spans.select(*PAIR, "_from", "_to"), PAIR, "inner")
    in_span = flows.where((F.col("_day") > F.col("_from")) & (F.col("_day") <= F.col("_to")))
    moved = in_span.groupBy(*PAIR).agg(
        F.coalesce(F.sum("_sold"), F.lit(0).cast("long")).alias("_sold"),
        F.coalesce(F.sum("_ship"), F.lit(0).cast("long")).alias("_ship"),
    )
    per_pair = spans.join(moved, PAIR, "left").select(
        *PAIR,
        F.coalesce(F.col("_ship"), F.lit(0).cast("long")).alias("_ship"),
        (F.col("_to_count").cast("long") - F.col("_from_count").cast("long")
         + F.coalesce(F.col("_sold"), F.lit(0).cast("long"))).alias("_implied"),
    )
    per_branch = per_pair.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("_ship").cast("long").alias("shipped_units"),
        F.sum("_implied").cast("long").alias("implied_receipts"),
    )
    loss = F.col("shipped_units") - F.col("implied_receipts")
    return per_branch.select(
        "branch_id", "pairs", "shipped_units", "implied_receipts", loss.alias("loss_units"),
        F.when(F.col("shipped_units") != 0, loss / F.col("shipped_units")).alias("loss_share"),
    )


def forecast_accuracy_by_weekday(valid_plan: DataFrame, valid_sale: DataFrame, last_day: object) -> DataFrame:
    """Stored forecasts against actual sales per ISO weekday, to see which days the forecast misjudges.

    Over valid plan rows dated up to ``last_day``: plan_days, planned_units,
    actual_units (a missing or null sale counts 0), abs_error, bias =
    planned - actual, and wape = abs_error / actual_units (null without sales).
    """
    rows = plan_vs_actual(valid_plan, valid_sale, last_day)
    grouped = rows.groupBy(iso_weekday(F.col("sale_plan_date")).alias("dw")).agg(*_error_aggregates())
    return grouped.select(
        "dw", "plan_days", "planned_units", "actual_units", "abs_error",
        (F.col("planned_units") - F.col("actual_units")).alias("bias"),
        F.when(F.col("actual_units") != 0, F.col("abs_error") / F.col("actual_units")).alias("wape"),
    )
