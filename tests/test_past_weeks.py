"""Forecasts for many weeks at once and moving averages against plain computations, on made-up sales."""

import datetime as dt
import random
import re

import pytest

from shelfplan.operators import analytics, forecast, learned, past_weeks

FIRST = dt.date(2024, 8, 1)


@pytest.fixture(scope="module")
def sales():
    """{(product, store): {date: count}} with steady, rare, negative and long interrupted sales."""
    rng = random.Random(6)
    found = {}
    for pair in range(30):
        share = (0.9, 0.3, 0.05, 0.01)[pair % 4]
        days = [FIRST + dt.timedelta(days=i) for i in range(150) if rng.random() < share and not (pair % 3 == 0 and 30 < i < 100)]
        found[pair % 6, pair // 6] = {day: rng.choice([None, 0, -1, 1, 2, 5, 40]) for day in days}
    return found


@pytest.fixture(scope="module")
def valid_sale(spark, sales):
    rows = [(*pair, day, count) for pair, days in sales.items() for day, count in days.items()]
    return spark.createDataFrame(rows, "product_id long, branch_id long, sale_date date, sale_count int").cache()


def history(days, start, offset):
    return [days.get(start + dt.timedelta(days=offset - 7 * k)) for k in range(1, 6)]


def planned(days, start, offset):
    counts = [c for c in history(days, start, offset) if c]
    return int(sum(counts) / len(counts)) if counts else 0


def planned_pairs(sales, start):
    return [(pair, days) for pair, days in sales.items() if any(0 < (start - day).days <= 35 for day in days)]


@pytest.mark.parametrize("weeks", [[7, 8, 9, 10, 11, 12, 13, 14, 15, 16], [6, 13, 20], [30]])
def test_forecasts_and_errors_of_several_weeks(valid_sale, sales, weeks):
    starts = [FIRST + dt.timedelta(days=7 * week) for week in weeks]
    want, errors = {}, {}
    for start in starts:
        for pair, days in planned_pairs(sales, start):
            for i in range(7):
                plan, actual = planned(days, start, i), days.get(start + dt.timedelta(days=i)) or 0
                want[(start, *pair, start + dt.timedelta(days=i))] = plan
                errors.setdefault(start, []).append((plan, actual, abs(plan - actual)))
    found = forecast.multi_week_forecast(valid_sale, starts).collect()
    assert len(found) == len(want) and all(r.dw == r.sale_plan_date.isoweekday() for r in found)
    assert {(r.plan_week_start, r.product_id, r.branch_id, r.sale_plan_date): r.sale_plan_count for r in found} == want
    tested = {r.plan_week_start: (r.series * 7, r.planned_units, r.actual_units, r.abs_error)
              for r in forecast.forecast_backtest(valid_sale, starts).collect()}
    assert tested == {start: (len(rows), *map(sum, zip(*rows))) for start, rows in errors.items()}


def test_features_of_the_learned_forecast(valid_sale, sales):
    start = FIRST + dt.timedelta(days=84)
    found = {(r.product_id, r.branch_id, r.sale_plan_date): (r.base, r.median, r.mean0, r.recent, r.actual)
             for r in learned._week_features(valid_sale, [start]).collect()}
    want = {}
    for pair, days in planned_pairs(sales, start):
        recent = sum(days.get(start - dt.timedelta(days=k)) or 0 for k in range(1, 15)) / 14
        for i in range(7):
            counts, day = sorted(c or 0 for c in history(days, start, i)), start + dt.timedelta(days=i)
            want[(*pair, day)] = pytest.approx((planned(days, start, i), counts[2], sum(counts) / 5, recent, days.get(day) or 0))
    assert found == want


def test_weeks_must_start_on_one_weekday(valid_sale):
    with pytest.raises(ValueError):
        past_weeks.past_weeks(valid_sale, [FIRST, FIRST + dt.timedelta(days=8)], 5)


def test_moving_averages_across_gaps(valid_sale, sales):
    first, last = FIRST + dt.timedelta(days=20), FIRST + dt.timedelta(days=140)
    want = {}
    for pair, days in sales.items():
        for offset in range((last - first).days + 1):
            day = first + dt.timedelta(days=offset)
            window = [day - dt.timedelta(days=k) for k in range(28)]
            if any(d in days for d in window):
                counts = [days.get(d) or 0 for d in window]
                want[(*pair, day)] = pytest.approx((sum(counts[:7]) / 7, sum(counts) / 28))
    found = analytics.moving_average_sales(valid_sale, first, last).collect()
    assert len(found) == len(want)
    assert {(r.product_id, r.branch_id, r.sale_date): (r.avg_7d, r.avg_28d) for r in found} == want


def test_features_of_the_learned_forecast_are_compiled(spark, valid_sale, capsys):
    """The JVM only interprets methods of more than 8000 bytes, which takes several times as long."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        learned._week_features(valid_sale, [FIRST + dt.timedelta(days=70)]).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_first_day_of_the_learned_forecast_comes_from_stored_rows(valid_sale):
    day = FIRST + dt.timedelta(days=84)
    stored = valid_sale.where(f"sale_date >= '{FIRST + dt.timedelta(days=14)}'")
    assert learned._training_weeks(stored, day, None) == [day - dt.timedelta(days=7 * k) for k in (5, 4, 3, 2, 1)]
