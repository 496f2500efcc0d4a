"""Transfers, demand estimates and further forecasts against plain versions. All rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfplan import runners, schemas
from shelfplan.operators import (
    intermittent, latest, reconcile, safety, seasonality, shifts, sold_out, spelling, store_groups, transfers, tuning,
)
from shelfplan.sources.tables import read_table

DAY = dt.date(2024, 12, 26)  # a Thursday
LOADED = dt.datetime(2025, 6, 1)


def days(count):
    return dt.timedelta(days=count)


def sales(spark, rows):
    return spark.createDataFrame([(p, b, day, day.isoweekday(), n, LOADED) for p, b, day, n in rows], schemas.SALE)


def test_surplus_fills_needs_in_line(spark):
    balances = [(1, 10, 5), (1, 11, 9), (1, 12, 5), (1, 20, -4), (1, 21, -12), (1, 22, 0), (2, 10, 3), (3, 10, -3), (4, 1, 2), (4, 2, -2)]
    got = transfers.match_surplus(spark.createDataFrame(balances, "product_id long, branch_id long, balance long")).collect()
    # Surplus in line: 9 of store 11, 5 of 10, 5 of 12.  Needs in line: 12 of store 21, 4 of 20.
    assert sorted(map(tuple, got)) == [(1, 10, 20, 2), (1, 10, 21, 3), (1, 11, 21, 9), (1, 12, 20, 2), (4, 1, 2, 2)]


def test_transfers_move_the_smaller_of_surplus_and_need(spark):
    random.seed(4)
    balances = [(p, b, random.randint(-30, 30)) for p in range(20) for b in range(40)]
    given, taken, moved = defaultdict(int), defaultdict(int), defaultdict(int)
    for p, giver, taker, units in transfers.match_surplus(spark.createDataFrame(balances, "product_id long, branch_id long, balance long")).collect():
        given[p, giver] += units
        taken[p, taker] += units
        moved[p] += units
    balance = {(p, b): n for p, b, n in balances}
    assert all(n <= balance[key] for key, n in given.items()) and all(n <= -balance[key] for key, n in taken.items())
    for p in range(20):
        own = [n for q, _, n in balances if q == p]
        assert moved[p] == min(sum(n for n in own if n > 0), -sum(n for n in own if n < 0))


def likelihood_slope(mean, normal, ended):
    """Derivative of the log likelihood, with tails summed term by term."""
    total = sum(normal) / mean - len(normal)
    for count in ended:
        if count:
            top = int(max(mean, count) + 20 * math.sqrt(max(mean, count)) + 50)
            tail = sum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(count, top))
            total += math.exp((count - 1) * math.log(mean) - mean - math.lgamma(count)) / tail
    return total


def test_sold_out_demand_is_the_likeliest_mean(spark):
    rng = np.random.default_rng(1)
    groups = [([5, 7], [6]), ([3], [40] * 30), ([0, 1], [1, 2, 3]), ([0], [0, 4]), ([900, 1100], [2, 1300]), ([2], [0] * 9), ([0] * 40, [1])]
    groups += [(rng.poisson(m, 1 + i % 9).tolist(), rng.integers(0, 2 * m + 1, 1 + i % 5).tolist()) for i, m in enumerate([1, 3, 10, 50, 200] * 8)]
    rows = [(i, float(len(a)), float(sum(a)), list(map(float, b))) for i, (a, b) in enumerate(groups)]
    table = spark.createDataFrame(rows, "i int, days double, units double, ended array<double>")
    found = {r.i: r.mean for r in table.select("i", sold_out.likeliest_mean(F.col("days"), F.col("units"), F.col("ended")).alias("mean")).collect()}
    for i, (normal, ended) in enumerate(groups):
        if sum(normal) + sum(ended) == 0:
            assert found[i] == 0
        else:  # the best mean lies within 0.01% of the one found
            assert likelihood_slope(found[i] * 0.9999, normal, ended) > 0 > likelihood_slope(found[i] * 1.0001, normal, ended), (normal, ended, found[i])


def test_sold_out_days_raise_demand(spark):
    monday = DAY - days(3)
    rows = [(1, 1, monday - days(7 * i), n) for i, n in enumerate([4, 6, 5, -2, None])] + [(1, 2, monday, 0), (1, 3, monday, 8), (1, 4, monday, 3)]
    empty = [(1, 1, monday - days(14), -1, LOADED), (1, 2, monday, 0, LOADED), (1, 3, monday, 0, LOADED), (1, 4, monday, 1, LOADED)]
    got = {r.branch_id: r for r in sold_out.sold_out_demand(sales(spark, rows), spark.createDataFrame(empty, schemas.REMAIN)).collect()}
    assert (got[1].days, got[1].sold_out_days, got[1].mean_sold, got[1].dw) == (3, 1, 5.0, 1) and 5.3 < got[1].mean_demand < 7
    assert got[2].mean_demand == 0 and got[3].mean_demand is None and got[4].mean_demand == 3


def test_safety_stock_covers_the_misses_asked_for(spark):
    week = [(1, 1, DAY - days(7 * w), 10) for w in range(1, 6)] + [(1, 1, DAY, 17), (1, 1, DAY + days(2), 4), (1, 2, DAY, 50)]
    # Misses of three days from Thursday to Monday: 7 + 0 + 4, 0 + 4 + 0, 4, 0, 0.
    for percent, units in ((20, 0), (60, 4), (80, 4), (81, 11), (100, 11)):
        assert [tuple(r) for r in safety.safety_stock(sales(spark, week), [DAY], percent).collect()] == [(1, 1, 5, units)]


def test_reconciled_forecasts_add_up(spark, data_dirs):
    rows = latest.valid_sale(read_table(spark, data_dirs["sf0.001"], "sale"))
    got = reconcile.reconciled_forecast(rows, DAY).toPandas()
    used = rows.where("sale_count > 0 and sale_date >= '2024-11-21' and sale_date < '2024-12-26'").toPandas()
    for key in ("product_id", "branch_id"):
        want, found = used.groupby(key)["sale_count"].sum() / 5, got.groupby(key)["forecast"].sum()
        assert len(want) == len(found) and np.allclose(want, found, rtol=1e-4)
    pairs = got.groupby(["product_id", "branch_id"])[["planned_count", "forecast"]].sum()
    planned, fitted = (pairs[name].unstack(fill_value=0).to_numpy(float) for name in ("planned_count", "forecast"))
    total = used.groupby(["product_id", "branch_id"])["sale_count"].sum().unstack(fill_value=0).to_numpy(float) / 5
    for _ in range(20_000):
        planned *= (total.sum(axis=1) / planned.sum(axis=1))[:, None]
        planned *= total.sum(axis=0) / planned.sum(axis=0)
    assert np.allclose(planned, fitted, rtol=5e-3)
    assert reconcile.reconciled_forecast(rows.limit(0), DAY).count() == 0


def test_intermittent_sales_are_smoothed_by_size_and_gap(spark):
    rows = [(1, 1, DAY - days(60), 10), (1, 1, DAY - days(50), 20), (1, 1, DAY - days(45), 0), (1, 1, DAY - days(30), 5), (1, 1, DAY, 999),
            (1, 2, DAY - days(40), 5), (1, 2, DAY - days(36), 5), (1, 3, DAY - days(9), 5), (1, 3, DAY - days(8), None)]
    got = intermittent.intermittent_forecast(sales(spark, rows), DAY).collect()
    # Size: 10, 11, 10.4.  Gap: 10, 10, 11.
    assert len(got) == 1 and got[0][:3] == (1, 1, 3) and np.allclose(got[0][3:], (10.4, 11, 10.4 / 11))


def test_planted_shifts_raise_alerts_and_steady_sales_none(spark):
    first = DAY - days(400)
    steady = [10 + (i % 3) for i in range(200)]
    moved = steady[:100] + [20 + (i % 3) for i in range(100)]
    fallen = steady[:60] + [None] * 5 + [4] * 60
    rows = [(p, 1, first + days(i), n) for p, counts in enumerate([steady, moved, fallen, steady[:28]]) for i, n in enumerate(counts)]
    got = sorted(map(tuple, shifts.demand_shift_alerts(sales(spark, rows)).collect()))
    assert [(p, direction) for p, _, _, direction, _ in got] == [(1, "up"), (2, "down")]
    assert first + days(100) <= got[0][2] <= first + days(103) and first + days(65) <= got[1][2] <= first + days(68)
    assert all(abs(r[4] - 11) < 0.1 for r in got)


def test_calendar_effects_are_least_squares(spark):
    rng = np.random.default_rng(2)
    first = dt.date(2023, 3, 5)
    rows, want = [], {}
    for product, length in ((1, 365), (2, 600), (3, 364)):
        dates = [first + days(i) for i in range(length)]
        counts = [int(5 * d.isoweekday() + 3 * d.month + i / 10 + rng.integers(0, 9)) for i, d in enumerate(dates)]
        rows += [(product, b, d, n if b == 1 else 1) for d, n in zip(dates, counts) for b in (1, 2)]
        x = np.array([[d.isoweekday() == w for w in range(1, 8)] + [d.month == m for m in range(2, 13)] + [i] for i, d in enumerate(dates)], float)
        if length >= 365:
            want |= {(product, t): e for t, e in zip(seasonality.TERMS, np.linalg.lstsq(x, np.array(counts) + 1.0, rcond=None)[0])}
    got = {(r.product_id, r.term): r.effect for r in seasonality.calendar_effects(sales(spark, rows)).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[key], want[key], rel_tol=1e-7, abs_tol=1e-7) for key in want)


def plain_cost(points, centres):
    for _ in range(60):
        near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[near == g].mean(axis=0) if (near == g).any() else c for g, c in enumerate(centres)])
    return ((points - centres[near]) ** 2).sum()


def group_cost(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.group_id].append(r.profile)
    assert all(min(r.branch_id for r in rows if r.group_id == g) == g for g in groups)
    return len(groups), sum(((np.array(g) - np.mean(g, axis=0)) ** 2).sum() for g in groups.values())


def test_store_groups_are_as_tight_as_many_random_starts(spark, data_dirs):
    rng = np.random.default_rng(8)
    rows = [(1, b, DAY - days(i), int(rng.integers(1, 60)) + 200 * (i == b % 4)) for b in range(80) for i in range(7)] + [(1, 99, DAY, 0)]
    table = sales(spark, rows)
    found = store_groups.store_groups(table, 5).collect()
    points = np.array([r.profile for r in found])
    best = min(plain_cost(points, points[rng.permutation(len(points))[:5]]) for _ in range(50))
    groups, cost = group_cost(found)
    assert len(found) == 80 and groups <= 5 and cost <= 1.25 * best + 1e-9
    again = store_groups.store_groups(table.orderBy(F.rand(3)).repartition(7), 5).collect()
    assert sorted((r.branch_id, r.group_id) for r in again) == sorted((r.branch_id, r.group_id) for r in found)
    two = store_groups.store_groups(sales(spark, [(1, b, DAY - days(b % 2), 5) for b in range(6)]), 5).collect()
    assert sorted((r.branch_id, r.group_id) for r in two) == [(b, b % 2) for b in range(6)]
    assert store_groups.store_groups(table.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names_equal_brute_force(spark):
    random.seed(6)
    names = {"молоко зорька 1 л", "tea 100 g black", "tea 10 g black"}
    for size in (8, 9, 10, 11, 13, 17):
        base = "".join(random.choice("aбc1 ") for _ in range(size)).strip().ljust(size, "x")
        for _ in range(60):
            name = list(base)
            for _ in range(random.randint(1, 3)):
                at = random.randrange(len(name))
                name[at:at + random.randint(0, 1)] = random.choice(["", "b", "ж", "1"])
            names.add(" ".join("".join(name).split()))
    names = sorted(n for n in names if len(n) >= 8)
    digits = {n: "".join(c for c in n if c in "0123456789") for n in names}
    want = {("product", a, b, distance(a, b)) for i, a in enumerate(names) for b in names[i + 1:] if digits[a] == digits[b] and distance(a, b) <= 2}
    rows = [(i, n.upper() if i % 3 else f"  {n} ", None) for i, n in enumerate([*names, *names[:9], None, "short"])]
    table = spark.createDataFrame(rows, schemas.PRODUCT)
    got = spelling.misspelt_names({"product": table, "branch": table.select("product_id", "name").limit(0)}).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


@pytest.mark.parametrize("counts, method, planned", [([8, 8, 8, 8], "mean", 8), ([6, 0, 0, 0], "every_day", 1), ([9, 3, 3, 3], "low", 3)])
def test_each_pair_gets_its_best_method(spark, counts, method, planned):
    rows = [(1, 1, DAY - days(7 * w), counts[w % 4]) for w in range(1, 20)]
    got = tuning.self_tuning_forecast(sales(spark, rows), DAY).orderBy("sale_plan_date").collect()
    assert len(got) == 7 and {r.method for r in got} == {method}
    assert [r.sale_plan_count for r in got] == [planned] + [0] * 6 and got[0].sale_plan_date == DAY


def test_self_tuning_run_replaces_only_its_week(spark, data_dirs, scratch_dir):
    from shelfplan.plans import jobs
    from shelfplan.sources import store

    folder = data_dirs["sf0.001"]
    plans = read_table(spark, folder, "sales_plan")
    store.seed_store(spark, plans, scratch_dir + "/plan", schemas.SALES_PLAN, "sale_plan_date")
    for _ in range(2):
        rows = jobs.self_tuning_forecast_job(spark, read_table(spark, folder, "sale"), scratch_dir + "/plan", DAY, run_time=runners.RUN_TIME)
    stored = jobs.read_plan_store(spark, scratch_dir + "/plan", "sales_plan")
    assert stored.where("sale_plan_date < '2024-12-26'").exceptAll(plans.where("sale_plan_date < '2024-12-26'")).isEmpty()
    week = stored.where("sale_plan_date >= '2024-12-26'")
    assert week.count() == rows.count() and week.select("product_id", "branch_id", "sale_plan_date", "dw", "sale_plan_count").exceptAll(rows.drop("method")).isEmpty()
