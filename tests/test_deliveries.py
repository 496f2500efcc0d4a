"""Sharing scarce supply, first deliveries of new stores, and the replay, on small rows worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from shelfplan import schemas
from shelfplan.operators import allocation, openings, replay

DAY = dt.date(2020, 2, 6)  # a Thursday
LOADED = dt.datetime(2020, 6, 1)


def days(count):
    return dt.timedelta(days=count)


def sales(spark, rows):
    return spark.createDataFrame([(p, b, day, day.isoweekday(), n, LOADED) for p, b, day, n in rows], schemas.SALE)


def catalogue(spark):
    return (spark.createDataFrame([(1, "Milk", 1), (2, "Salt", 2), (3, "Tea", None)], schemas.PRODUCT),
            spark.createDataFrame([(1, 10), (2, None)], schemas.BOX_TYPE))


def test_shares_are_exact_and_ties_go_to_the_smaller_store(spark):
    requests = spark.createDataFrame(
        [(1, 1, DAY, 3), (1, 2, DAY, 3), (1, 3, DAY, 3), (1, 4, DAY, 1), (1, 1, DAY + days(1), 5), (2, 1, DAY, 4)],
        "product_id long, branch_id long, load_plan_date date, requested_boxes int")
    supply = spark.createDataFrame([(1, 5)], "product_id long, supply long")
    got = {tuple(r)[:3]: r.allocated_boxes for r in allocation.allocate_supply(requests, supply).collect()}
    # Of 10 boxes asked there are 5: shares 1.5, 1.5, 1.5 and 0.5, so two boxes are left over.
    assert got == {(1, 1, DAY): 2, (1, 2, DAY): 2, (1, 3, DAY): 1, (1, 4, DAY): 0, (1, 1, DAY + days(1)): 5, (2, 1, DAY): 0}


def test_supply_is_an_average_shipment_day(spark):
    rows = [(1, 1, DAY, 3, LOADED), (1, 2, DAY, 4, LOADED), (1, 1, DAY + days(1), 0, LOADED), (2, 1, DAY + days(1), None, LOADED)]
    got = allocation.scarce_supply_allocation(spark.createDataFrame(rows, schemas.LOAD_PLAN)).collect()
    # 7 boxes on 2 days are 3 a day: shares 9/7 and 12/7.
    assert sorted(map(tuple, got)) == [(1, 1, DAY, 3, 1), (1, 2, DAY, 4, 2)]


@pytest.mark.parametrize("own_sales", [1, 500])
def test_first_delivery_ignores_what_the_new_store_sells(spark, own_sales):
    rows = [
        (1, 1, DAY - days(35), 9), (1, 2, DAY - days(7), 14), (1, 1, DAY - days(14), 0),  # Thursdays: mean 11.5 truncates to 11
        (1, 1, DAY - days(6), 5), (1, 1, DAY - days(36), 999),  # a Friday; a day before the window
        (1, 7, DAY, own_sales), (2, 7, DAY, own_sales), (3, 7, DAY, own_sales),  # salt and tea have no known capacity
        (1, 8, DAY + days(3), 1), (1, 7, DAY + days(35), 4),
    ]
    got = openings.new_store_first_delivery(sales(spark, rows), *catalogue(spark), day_count=8).where("branch_id = 7").collect()
    # Thursday comes up twice in eight days: 2 x 11 + 5.
    assert list(map(tuple, got)) == [(7, 1, DAY - days(1), 27, 3)]


def test_first_delivery_without_sales(spark):
    assert openings.new_store_first_delivery(sales(spark, []), *catalogue(spark)).count() == 0


def test_replay_carries_stock_and_counts_lost_sales(spark):
    rows = [
        (1, 1, DAY - days(7), 12), (1, 1, DAY, 15), (1, 1, DAY + days(1), 9), (1, 1, DAY + days(7), 2),
        (1, 2, DAY - days(300), 5), (1, 3, DAY + days(300), 5), (2, 1, DAY, 5),
    ]
    got = replay.replenishment_replay(sales(spark, rows), *catalogue(spark), DAY, DAY + days(7), cover=1).collect()
    # Day 1: forecast 12, 2 boxes, 15 sold, 5 left.  Day 2: 9 asked, 4 lost.  Day 8: forecast (12 + 15) div 2 = 13,
    # 2 boxes, 2 sold, 18 left.  Pairs that sell only outside the replay have a row of zeros.
    assert sorted(map(tuple, got)) == [(1, 1, 4, 26, 4, 1, 23), (1, 2, 0, 0, 0, 0, 0), (1, 3, 0, 0, 0, 0, 0)]
