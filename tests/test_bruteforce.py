"""Forecast and stock against direct Python computations on random small histories.

The rows are random and made up for the test; they include null counts, zero and
negative counts, exact repeats and later corrections.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfplan import schemas
from shelfplan.operators import forecast, latest, stock

BASE = dt.date(2024, 1, 1)
DAYS = 40
PLAN_DAY = BASE + dt.timedelta(days=35)  # a Tuesday; the week need not start on a Thursday

count = st.one_of(st.none(), st.integers(-3, 12))
sale_row = st.tuples(st.integers(1, 2), st.integers(1, 2), st.integers(0, DAYS - 1), count, st.integers(0, 3))
snap_row = st.tuples(st.integers(1, 2), st.integers(1, 2), st.integers(0, DAYS - 1), count, st.integers(0, 3))


def _loaded(day_index, lag):
    return dt.datetime.combine(BASE + dt.timedelta(days=day_index + 1), dt.time(1)) + dt.timedelta(hours=lag)


def _valid(rows):
    best = {}
    for p, b, d, c, lag in rows:
        rank = (_loaded(d, lag), c is not None, c if c is not None else 0)
        key = (p, b, d)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, c)
    return {k: v[1] for k, v in best.items()}


def _frames(spark, sales, snaps):
    sale = spark.createDataFrame(
        [(p, b, BASE + dt.timedelta(days=d), None, c, _loaded(d, lag)) for p, b, d, c, lag in sales + sales[:3]],
        schemas.SALE)
    remain = spark.createDataFrame(
        [(p, b, BASE + dt.timedelta(days=d), c, _loaded(d, lag)) for p, b, d, c, lag in snaps], schemas.REMAIN)
    return sale, remain


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale_row, min_size=1, max_size=60))
def test_weekly_forecast_matches_direct_computation(spark, sales):
    sale, _ = _frames(spark, sales, [])
    got = {(r["product_id"], r["branch_id"], r["sale_plan_date"]): r["sale_plan_count"]
           for r in forecast.weekly_forecast(latest.valid_sale(sale), PLAN_DAY).collect()}
    valid = _valid(sales)
    start = PLAN_DAY - dt.timedelta(days=35)
    want = {}
    pairs = {(p, b) for (p, b, d) in valid if start <= BASE + dt.timedelta(days=d) < PLAN_DAY}
    for p, b in pairs:
        for i in range(7):
            day = PLAN_DAY + dt.timedelta(days=i)
            vals = [c for (q, r, d), c in valid.items() if (q, r) == (p, b) and c not in (None, 0)
                    and start <= BASE + dt.timedelta(days=d) < PLAN_DAY
                    and (BASE + dt.timedelta(days=d)).isoweekday() == day.isoweekday()]
            total = sum(vals)
            want[(p, b, day)] = (abs(total) // len(vals)) * (1 if total >= 0 else -1) if vals else 0
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale_row, max_size=50), st.lists(snap_row, max_size=20), st.integers(0, DAYS - 1))
def test_stock_on_hand_matches_direct_computation(spark, sales, snaps, as_of_index):
    sale, remain = _frames(spark, sales, snaps)
    as_of = BASE + dt.timedelta(days=as_of_index)
    got = {(r["product_id"], r["branch_id"]): (r["snapshot_date"], r["stock_count"])
           for r in stock.stock_on_hand(latest.kept_snapshots(remain), latest.valid_sale(sale), as_of).collect()}
    vs, vr = _valid(sales), _valid(snaps)
    kept = {k: c for k, c in vr.items() if c is not None}
    pairs = {(p, b) for (p, b, d) in vs if d <= as_of_index} | {(p, b) for (p, b, d) in kept if d <= as_of_index}
    want = {}
    for p, b in pairs:
        days = [d for (q, r, d) in kept if (q, r) == (p, b) and d <= as_of_index]
        if not days:
            want[(p, b)] = (None, 0)
            continue
        s = max(days)
        sold = sum(c for (q, r, d), c in vs.items() if (q, r) == (p, b) and c is not None and s < d <= as_of_index)
        want[(p, b)] = (BASE + dt.timedelta(days=s), max(0, kept[(p, b, s)] - sold))
    assert got == want
