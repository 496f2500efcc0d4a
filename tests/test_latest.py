"""The valid-row rule on small rows built here, including odd ones (all made up for the tests)."""

import datetime as dt

from shelfplan import schemas
from shelfplan.operators import latest, stock

D, T = dt.date, dt.datetime


def test_latest_load_wins_then_largest_count_nulls_lowest(spark):
    rows = [
        (1, 1, D(2024, 1, 1), 1, 5, T(2024, 1, 2)),
        (1, 1, D(2024, 1, 1), 1, 7, T(2024, 1, 3)),  # correction loaded later: wins
        (1, 1, D(2024, 1, 1), 1, 9, T(2024, 1, 2)),
        (1, 2, D(2024, 1, 1), 1, None, T(2024, 1, 2)),  # a null count ties with 3: 3 wins
        (1, 2, D(2024, 1, 1), 1, 3, T(2024, 1, 2)),
        (1, 3, D(2024, 1, 1), 1, None, T(2024, 1, 2)),  # only a null count: kept
        (1, 4, D(2024, 1, 1), 1, 4, T(2024, 1, 2)),  # an exact repeat counts once
        (1, 4, D(2024, 1, 1), 1, 4, T(2024, 1, 2)),
        (1, 5, D(2024, 1, 1), None, -2, T(2024, 1, 2)),  # negative count and null weekday kept as they are
    ]
    got = {(r["branch_id"]): r["sale_count"] for r in
           latest.valid_sale(spark.createDataFrame(rows, schemas.SALE)).collect()}
    assert got == {1: 7, 2: 3, 3: None, 4: 4, 5: -2}
    assert latest.valid_sale(spark.createDataFrame(rows, schemas.SALE)).count() == 5


def test_null_count_snapshot_is_dropped_after_choosing(spark):
    rows = [
        (1, 1, D(2024, 1, 5), 10, T(2024, 1, 6)),
        (1, 1, D(2024, 1, 5), None, T(2024, 1, 7)),  # latest recount is null: the day has no snapshot
        (1, 1, D(2024, 1, 3), 20, T(2024, 1, 4)),
    ]
    sales = [(1, 1, D(2024, 1, 4), 4, 2, T(2024, 1, 5)), (1, 1, D(2024, 1, 5), 5, 30, T(2024, 1, 6))]
    kept = latest.kept_snapshots(spark.createDataFrame(rows, schemas.REMAIN))
    sale = latest.valid_sale(spark.createDataFrame(sales, schemas.SALE))
    out = stock.stock_on_hand(kept, sale, "2024-01-05").collect()
    assert [(r["snapshot_date"], r["stock_count"], r["stock_source"]) for r in out] == [
        (D(2024, 1, 3), 0, "rolled_forward")  # 20 - 2 - 30 floors at 0
    ]


def test_daily_stock_equals_single_day_estimates(spark):
    snaps = [(1, 1, D(2024, 1, 2), 50, T(2024, 1, 3)), (1, 1, D(2024, 1, 6), 5, T(2024, 1, 7)),
             (2, 1, D(2024, 1, 4), -3, T(2024, 1, 5))]
    sales = [(1, 1, D(2024, 1, d), 1, 7, T(2024, 1, d + 1)) for d in range(1, 9)] + [
        (3, 1, D(2024, 1, 5), 5, None, T(2024, 1, 6))]
    kept = latest.kept_snapshots(spark.createDataFrame(snaps, schemas.REMAIN))
    sale = latest.valid_sale(spark.createDataFrame(sales, schemas.SALE))
    daily = {(r["product_id"], r["stock_date"]): (r["snapshot_date"], r["stock_count"])
             for r in stock.daily_stock(kept, sale, "2024-01-01", "2024-01-08").collect()}
    for day in range(1, 9):
        at = D(2024, 1, day)
        for r in stock.stock_on_hand(kept, sale, at).collect():
            assert daily[(r["product_id"], at)] == (r["snapshot_date"], r["stock_count"])
    assert daily[(1, D(2024, 1, 5))] == (D(2024, 1, 2), 29)
    assert daily[(2, D(2024, 1, 8))] == (D(2024, 1, 4), 0)
    assert (3, D(2024, 1, 4)) not in daily and daily[(3, D(2024, 1, 5))] == (None, 0)
