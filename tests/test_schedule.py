"""The multi-day shipment schedule against a direct day-by-day computation."""

import datetime as dt

from shelfplan import runners
from shelfplan.operators import dimensions, latest, stock
from shelfplan.sources.tables import read_table


def test_schedule_matches_day_by_day_loop(spark, data_dirs):
    folder = data_dirs["sf0.001"]
    first, days, cover = dt.date(2024, 12, 26), 3, 3
    got = {(r["product_id"], r["branch_id"], r["load_plan_date"]): (r["stock_count"], r["demand_count"],
                                                                   r["load_plan_box_count"])
           for r in runners.multi_day_shipment_schedule(spark, folder).collect()}
    plan = latest.valid_sales_plan(read_table(spark, folder, "sales_plan")).collect()
    caps = {r["product_id"]: r["count_of_units"] for r in dimensions.product_capacity(
        read_table(spark, folder, "product"), read_table(spark, folder, "box_type")).collect()}
    start = {(r["product_id"], r["branch_id"]): r["stock_count"] for r in stock.stock_on_hand(
        latest.kept_snapshots(read_table(spark, folder, "remain")),
        latest.valid_sale(read_table(spark, folder, "sale")), first - dt.timedelta(days=1)).collect()}
    last = first + dt.timedelta(days=days + cover - 2)
    daily = {}
    for r in plan:
        daily.setdefault((r["product_id"], r["branch_id"]), {})[r["sale_plan_date"]] = r["sale_plan_count"]
    want = {}
    for pair, by_day in daily.items():
        c = caps.get(pair[0])
        if not any(first <= d <= last for d in by_day) or c is None or c <= 0:
            continue
        level = start.get(pair, 0)
        for k in range(days):
            d = first + dt.timedelta(days=k)
            demand = sum(by_day.get(d + dt.timedelta(days=i), 0) for i in range(cover))
            need = demand - level
            boxes = 0 if need <= 0 else -(-need // c)
            want[(pair[0], pair[1], d - dt.timedelta(days=1))] = (level, demand, boxes)
            level = max(0, level + boxes * c - by_day.get(d, 0))
    assert got == want
    assert len(want) > 0
