"""A four-series scenario, small enough to check by hand.

History from 2020-01-02, a plan week from Thursday 2020-02-06, and deliveries
covering three days from 2020-02-06.  The rows are made up for the tests.
"""

import datetime as dt

from shelfplan import schemas

D = dt.date


def loaded(day):
    return dt.datetime(day.year, day.month, day.day, 2, 0) + dt.timedelta(days=1)


BOX_TYPE = [(1, 27), (2, 10)]
PRODUCT = [(2, "Milk", 2), (6, "Apples", 1)]
BRANCH = [(1, "North"), (3, "South")]

SALE = [
    (2, 1, D(2019, 12, 26), 4, 100),  # before the history window
    (2, 1, D(2020, 1, 16), 4, 10),
    (2, 1, D(2020, 1, 23), 4, 11),
    (2, 1, D(2020, 1, 30), 4, 11),  # mean 10.67 truncates to 10
    (2, 1, D(2020, 1, 24), 5, 0),  # a zero day is ignored
    (2, 1, D(2020, 1, 31), 5, 20),
    (2, 1, D(2020, 2, 1), 6, 7),
    (2, 1, D(2020, 2, 6), 4, 99),  # on the plan day; must not leak in
    (2, 3, D(2020, 1, 2), 4, 5),  # first day of the window counts
    (2, 3, D(2020, 2, 3), 1, 4),  # on the snapshot day; not subtracted
    (2, 3, D(2020, 2, 4), 2, 6),  # after the snapshot; subtracted
    (6, 1, D(2020, 1, 31), 5, 54),  # a series with no snapshot
    (6, 3, D(2020, 1, 23), 4, 140),
    (6, 3, D(2020, 1, 30), 4, 149),  # mean 144.5 truncates to 144
    (6, 3, D(2020, 2, 5), 3, 9),  # exceeds the snapshot
]

REMAIN = [
    (2, 1, D(2020, 2, 1), 50),  # superseded
    (2, 1, D(2020, 2, 5), 12),  # current
    (2, 3, D(2020, 2, 3), 40),  # stale; rolled forward
    (2, 3, D(2020, 2, 7), 1),  # in the future; ignored
    (6, 3, D(2020, 2, 4), 5),  # rolls below zero; floored
]

PLAN_DAY = D(2020, 2, 6)
ANALYZE_DAY = D(2020, 1, 2)

# Expected forecast, Thursday 02-06 to Wednesday 02-12.
FORECAST = {
    (2, 1): [10, 20, 7, 0, 0, 0, 0],
    (2, 3): [5, 0, 0, 0, 4, 6, 0],
    (6, 1): [0, 54, 0, 0, 0, 0, 0],
    (6, 3): [144, 0, 0, 0, 0, 0, 9],
}

# (demand, stock, stock_source, need, capacity, boxes, units) per pair, shipped 2020-02-05.
SHIPMENT = {
    (2, 1): (37, 12, "snapshot", 25, 10, 3, 30),
    (2, 3): (5, 34, "rolled_forward", -29, 10, 0, 0),
    (6, 1): (54, 0, "none", 54, 27, 2, 54),
    (6, 3): (144, 0, "rolled_forward", 144, 27, 6, 162),
}


def tables(spark, branch=BRANCH):
    return {
        "box_type": spark.createDataFrame(BOX_TYPE, schemas.BOX_TYPE),
        "product": spark.createDataFrame(PRODUCT, schemas.PRODUCT),
        "branch": spark.createDataFrame(branch, schemas.BRANCH),
        "sale": spark.createDataFrame([r + (loaded(r[2]),) for r in SALE], schemas.SALE),
        "remain": spark.createDataFrame([r + (loaded(r[2]),) for r in REMAIN], schemas.REMAIN),
    }


def forecast_rows(planned_at=dt.datetime(2020, 2, 5, 20, 0)):
    rows = []
    for (p, b), counts in FORECAST.items():
        for i, c in enumerate(counts):
            day = PLAN_DAY + dt.timedelta(days=i)
            rows.append((p, b, day, day.isoweekday(), c, planned_at))
    return rows
