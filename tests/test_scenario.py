"""The hand-computed scenario: forecast, stock, shipment, statistics and reports."""

import datetime as dt

import pytest

import scenario as S
from shelfplan import schemas
from shelfplan.operators import dimensions, forecast, latest, reports, shipments, stats, stock


@pytest.fixture()
def t(spark):
    data = S.tables(spark)
    data["sales_plan"] = spark.createDataFrame(S.forecast_rows(), schemas.SALES_PLAN)
    return data


def test_forecast(t):
    rows = forecast.weekly_forecast(latest.valid_sale(t["sale"]), S.PLAN_DAY, S.ANALYZE_DAY).collect()
    got = {}
    for r in rows:
        got.setdefault((r["product_id"], r["branch_id"]), [None] * 7)[(r["sale_plan_date"] - S.PLAN_DAY).days] = (
            r["sale_plan_count"]
        )
        assert r["dw"] == r["sale_plan_date"].isoweekday()
    assert got == S.FORECAST
    assert len(rows) == 28


def test_later_sales_never_change_the_forecast(spark, t):
    extra = spark.createDataFrame([(2, 1, dt.date(2020, 2, 8), 6, 500, dt.datetime(2020, 2, 9))], schemas.SALE)
    base = forecast.weekly_forecast(latest.valid_sale(t["sale"]), S.PLAN_DAY, S.ANALYZE_DAY)
    more = forecast.weekly_forecast(latest.valid_sale(t["sale"].unionByName(extra)), S.PLAN_DAY, S.ANALYZE_DAY)
    assert sorted(base.collect()) == sorted(more.collect())


def test_scoped_forecast_equals_filtered_full_run(t):
    valid = latest.valid_sale(t["sale"])
    full = forecast.weekly_forecast(valid, S.PLAN_DAY, S.ANALYZE_DAY).where("product_id = 6 and branch_id = 3")
    scoped = forecast.weekly_forecast(valid, S.PLAN_DAY, S.ANALYZE_DAY, product_id=6, branch_id=3)
    assert sorted(full.collect()) == sorted(scoped.collect())


def test_analyze_day_must_precede_plan_day(t):
    with pytest.raises(ValueError):
        forecast.weekly_forecast(latest.valid_sale(t["sale"]), S.PLAN_DAY, S.PLAN_DAY)


def test_stock_on_hand(t):
    rows = stock.stock_on_hand(latest.kept_snapshots(t["remain"]), latest.valid_sale(t["sale"]), "2020-02-05")
    got = {(r["product_id"], r["branch_id"]): (r["stock_count"], r["stock_source"]) for r in rows.collect()}
    assert got == {k: (v[1], v[2]) for k, v in S.SHIPMENT.items()}


def test_shipment(t):
    rows = shipments.shipment_plan(
        latest.valid_sales_plan(t["sales_plan"]), latest.kept_snapshots(t["remain"]), latest.valid_sale(t["sale"]),
        t["product"], t["box_type"], "20200206", 3,
    ).collect()
    got = {(r["product_id"], r["branch_id"]): (r["demand_count"], r["stock_count"], r["need_count"],
                                               r["load_plan_box_count"], r["load_plan_date"]) for r in rows}
    want = {k: (v[0], v[1], v[3], v[5], dt.date(2020, 2, 5)) for k, v in S.SHIPMENT.items()}
    assert got == want


def test_shipment_units(spark, t):
    load = spark.createDataFrame(
        [(p, b, dt.date(2020, 2, 5), v[5], dt.datetime(2020, 2, 5, 21)) for (p, b), v in S.SHIPMENT.items()],
        schemas.LOAD_PLAN,
    )
    rows = dimensions.shipment_units(latest.valid_load_plan(load), t["product"], t["box_type"], t["branch"]).collect()
    assert {(r["product_id"], r["branch_id"]): r["units"] for r in rows} == {k: v[6] for k, v in S.SHIPMENT.items()}


def test_day_count_below_one_is_rejected(t):
    with pytest.raises(ValueError):
        shipments.horizon_demand(latest.valid_sales_plan(t["sales_plan"]), S.PLAN_DAY, 0)


def test_weekday_stats_order_and_values(t):
    rows = stats.weekday_sales_stats(latest.valid_sale(t["sale"]), product_id=6, branch_id=3).collect()
    got = [(r["sale_date"], r["sale_count"], r["avg_dw_count"], r["min_dw_count"], r["max_dw_count"]) for r in rows]
    assert got == [
        (dt.date(2020, 2, 5), 9, 9, 9, 9),
        (dt.date(2020, 1, 30), 149, 144, 140, 149),
        (dt.date(2020, 1, 23), 140, 144, 140, 149),
    ]


def test_actual_vs_forecast_report(spark, t):
    rows = reports.actual_vs_forecast(latest.valid_sale(t["sale"]), latest.valid_sales_plan(t["sales_plan"]),
                                      t["product"], t["branch"], 2).collect()
    assert len(rows) == 25
    assert sum(r["comment"] == "actual_sale" for r in rows) == 11
    keys = [((r["branch"] or ""), r["dw"], r["sale_date"]) for r in rows]
    assert keys == sorted(keys)


def test_same_store_names_collapse_equal_rows(spark, t):
    same = S.tables(spark, branch=[(1, "Central"), (3, "Central")])
    rows = reports.actual_vs_forecast(latest.valid_sale(same["sale"]), latest.valid_sales_plan(t["sales_plan"]),
                                      same["product"], same["branch"], 2).collect()
    assert len(rows) == 23


def test_stock_forecast_shipment_report(spark, t):
    load = spark.createDataFrame(
        [(p, b, dt.date(2020, 2, 5), v[5], dt.datetime(2020, 2, 5, 21)) for (p, b), v in S.SHIPMENT.items()],
        schemas.LOAD_PLAN,
    )
    rows = reports.stock_forecast_shipment(
        latest.valid_remain(t["remain"]), latest.valid_sales_plan(t["sales_plan"]), latest.valid_load_plan(load),
        t["product"], t["box_type"], t["branch"], 2, S.PLAN_DAY, 3,
    ).collect()
    kinds = [r["comment"] for r in rows]
    assert (kinds.count("closing_stock"), kinds.count("planned_load"), kinds.count("predicted_sale")) == (4, 2, 6)
    order = [(r["branch"], r["comment"]) for r in rows]
    assert order == sorted(order)


def test_scoped_shipment_equals_filtered_full_run(spark, data_dirs):
    from shelfplan.sources.tables import read_table

    folder = data_dirs["sf0.01"]
    t = {n: read_table(spark, folder, n) for n in ("sale", "remain", "sales_plan", "product", "box_type")}
    args = (latest.valid_sales_plan(t["sales_plan"]), latest.kept_snapshots(t["remain"]), latest.valid_sale(t["sale"]),
            t["product"], t["box_type"], "2024-12-26", 3)
    full = shipments.shipment_plan(*args)
    pair = full.orderBy("product_id", "branch_id").first()
    scoped = shipments.shipment_plan(*args, product_id=pair["product_id"], branch_id=pair["branch_id"])
    filtered = full.where((full.product_id == pair["product_id"]) & (full.branch_id == pair["branch_id"]))
    assert sorted(scoped.collect()) == sorted(filtered.collect())
    by_product = shipments.shipment_plan(*args, product_id=pair["product_id"])
    assert sorted(by_product.collect()) == sorted(full.where(full.product_id == pair["product_id"]).collect())
