"""Queries on a few rows, with results worked out by hand. All rows are made up for the tests."""

import datetime as dt

from shelfplan import schemas
from shelfplan.operators import analytics, approx, audits, filters, forecast, latest, stats, stock
from shelfplan.sources.tables import preview_rows

D = dt.date
AT = dt.datetime(2025, 1, 1, 3)
LATER = dt.datetime(2025, 1, 2, 3)


def sales(spark, *rows):
    """Rows of product, store, date and count; the stored weekday is wrong on purpose."""
    return spark.createDataFrame([(p, b, day, 7, count, AT) for p, b, day, count in rows], schemas.SALE)


def plans(spark, *rows):
    return spark.createDataFrame([(p, b, day, day.isoweekday(), count, at) for p, b, day, count, at in rows], schemas.SALES_PLAN)


def result(df):
    return sorted(map(tuple, df.collect()))


def test_planning_week_has_each_pair_once_a_day(spark):
    series = sales(spark, (1, 1, D(2024, 1, 1), 1), (1, 1, D(2024, 1, 2), 1), (2, 3, D(2024, 1, 1), None))
    week = [(D(2024, 12, 26) + dt.timedelta(days=i), dw) for i, dw in enumerate([4, 5, 6, 7, 1, 2, 3])]
    assert result(forecast.planning_week(series, "2024-12-26")) == sorted(
        [(p, b, day, dw) for p, b in ((1, 1), (2, 3)) for day, dw in week])


def test_sales_summary_uses_calendar_weekdays_and_truncates_toward_zero(spark):
    mondays = [D(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(5)]
    rows = [(1, 1, day, count) for day, count in zip(mondays, [4, 7, 0, None, 100])]
    rows += [(1, 2, mondays[0], -3), (1, 2, mondays[1], -4)]
    assert result(stats.sales_summary(sales(spark, *rows), mondays[0], mondays[3])) == [
        (1, 1, 1, 2, 11, 5, 4, 7), (1, 2, 1, 2, -7, -3, -4, -3)]


def test_preview_shows_nulls_first_and_repeats(spark):
    table = spark.createDataFrame([(2, "b"), (1, "z"), (1, None), (1, None), (None, "a")], "id long, name string")
    assert [tuple(r) for r in preview_rows(table, 4).collect()] == [(None, "a"), (1, None), (1, None), (1, "z")]
    assert preview_rows(table, 9).count() == 5


def test_date_range_includes_both_ends(spark):
    rows = sales(spark, *[(1, 1, D(2024, 12, day), day) for day in (24, 25, 26, 27)])
    kept = filters.filter_date_range(rows, "sale_date", "20241225", "2024-12-26")
    assert [r["sale_count"] for r in kept.orderBy("sale_count").collect()] == [25, 26]
    assert filters.filter_date_range(rows, "sale_date", "2024-12-26").count() == 2
    assert filters.filter_date_range(rows, "sale_date").count() == 4


def test_forecast_accuracy_by_week(spark):
    plan = plans(spark, (1, 1, D(2024, 12, 25), 5, AT), (1, 1, D(2024, 12, 26), 3, AT), (1, 1, D(2024, 12, 27), 4, AT),
                 (1, 1, D(2024, 12, 30), 50, AT))
    sold = sales(spark, (1, 1, D(2024, 12, 26), 5), (1, 1, D(2024, 12, 27), None), (1, 1, D(2024, 12, 28), 9))
    assert result(analytics.forecast_accuracy(plan, sold, "2024-12-29")) == [
        (1, 1, D(2024, 12, 19), 1, 5, 0, 5, 5), (1, 1, D(2024, 12, 26), 2, 7, 5, 6, 2)]


def test_implied_receipts_between_known_counts(spark):
    counts = [(1, 10), (3, None), (5, 12), (6, 0)]
    remain = spark.createDataFrame([(1, 1, D(2024, 1, day), count, AT) for day, count in counts], schemas.REMAIN)
    sold = sales(spark, *[(1, 1, D(2024, 1, day), count) for day, count in ((1, 100), (2, 3), (5, 4), (6, None))])
    assert result(stock.implied_receipts(latest.kept_snapshots(remain), sold)) == [
        (1, 1, D(2024, 1, 1), D(2024, 1, 5), 10, 12, 7, 9), (1, 1, D(2024, 1, 5), D(2024, 1, 6), 12, 0, 0, -12)]


def test_duplicate_audit_tells_repeats_from_corrections(spark):
    day = D(2024, 1, 1)
    rows = [(1, 1, day, 1, 5, AT)] * 3 + [(1, 1, day, 1, None, LATER)]
    rows += [(1, 2, day, 1, 5, AT), (1, 2, day, 1, 5, LATER), (1, 3, day, 1, 5, AT)]
    assert result(audits.sales_duplicate_audit(spark.createDataFrame(rows, schemas.SALE))) == [
        (1, 1, day, 4, 2, 2, 2, AT, LATER), (1, 2, day, 2, 2, 0, 1, AT, LATER)]


def test_moving_average_counts_days_without_sales_as_zero(spark):
    sold = sales(spark, (1, 1, D(2024, 12, 1), 14), (1, 1, D(2024, 12, 5), None), (2, 1, D(2024, 11, 10), 28))
    assert result(analytics.moving_average_sales(sold, "2024-12-07", "2024-12-08")) == [
        (1, 1, D(2024, 12, 7), 2.0, 0.5), (1, 1, D(2024, 12, 8), 0.0, 0.5), (2, 1, D(2024, 12, 7), 0.0, 1.0)]


def test_store_week_totals(spark):
    plan = plans(spark, (1, 1, D(2024, 12, 5), 5, AT))
    sold = sales(spark, (1, 1, D(2024, 12, 4), 70), (1, 1, D(2024, 12, 11), 3), (1, 1, D(2024, 12, 12), None))
    load = spark.createDataFrame([(1, 1, D(2024, 12, 6), 2, AT), (2, 2, D(2024, 12, 5), 4, AT)], schemas.LOAD_PLAN)
    product = spark.createDataFrame([(1, "Milk", 1), (2, "Tea", None)], schemas.PRODUCT)
    box_type = spark.createDataFrame([(1, 10)], schemas.BOX_TYPE)
    weeks = [D(2024, 12, 5), D(2024, 12, 12)]
    assert result(analytics.branch_week_kpis(plan, sold, load, product, box_type, weeks)) == [
        (1, weeks[0], 5, 3, 20), (1, weeks[1], 0, 0, 0), (2, weeks[0], 0, 0, 0)]


def test_plan_changes_between_runs(spark):
    day = D(2024, 12, 26)
    stored = plans(spark, (1, 1, day, 5, AT), (1, 1, day, 6, AT), (1, 1, day, 4, LATER), (1, 2, day, 8, AT),
                   (1, 2, day, 9, AT), (1, 3, day, 2, AT), (1, 3, day, 2, LATER))
    assert result(audits.sales_plan_change_audit(stored)) == [
        (1, 1, day, 2, AT, LATER, 6, 4, -2), (1, 3, day, 2, AT, LATER, 2, 2, 0)]


def test_sales_quantiles_are_ranks_of_the_rows(spark):
    monday = D(2024, 1, 1)
    rows = [(1, store, monday, store) for store in range(1, 11)] + [(1, 11, monday, 0), (1, 12, monday, None)]
    rows += [(2, store, monday, count) for store, count in enumerate([1, 1, 1, 8])]
    assert result(approx.approx_sales_quantiles(sales(spark, *rows))) == [(1, 1, 10, 5, 9), (2, 1, 4, 1, 8)]
