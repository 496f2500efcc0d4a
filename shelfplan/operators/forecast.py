"""Weekly demand forecast from weekday history.

The forecast for a day of the plan week is the truncated mean of the pair's
non-zero, non-null valid sales on the same ISO weekday within the history
window (35 days by default), or 0 when there are none.  Every pair with any
valid row in the window is planned for all seven days.

The work is one grouped aggregation per pair with seven conditional sums and
counts (map-side partial aggregation shrinks it before the shuffle), followed
by a seven-row expansion; there is no join and no product-by-store cross
product.  Several plan weeks are computed in one pass over rows that hold a week each.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.boxes import truncated_mean
from shelfplan.functions.dates import iso_weekday, parse_date
from shelfplan.operators.filters import filter_scope
from shelfplan.operators.past_weeks import mean_before, past_weeks

HISTORY_DAYS = 35
HISTORY_WEEKS = HISTORY_DAYS // 7
PAIR = ["product_id", "branch_id"]


def _nonzero(count: Column) -> Column:
    return count.isNotNull() & (count != 0)


def weekday_aggregates(day: Column, count: Column, with_range: bool = False) -> list[Column]:
    """Per ISO weekday d: s{d} = sum, n{d} = count (and lo{d}, hi{d}) of non-zero counts."""
    weekday = iso_weekday(day)
    keep = _nonzero(count)
    aggs = []
    for d in range(1, 8):
        hit = keep & (weekday == d)
        aggs.append(F.sum(F.when(hit, count.cast("long"))).alias(f"s{d}"))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"n{d}"))
        if with_range:
            aggs.append(F.min(F.when(hit, count)).alias(f"lo{d}"))
            aggs.append(F.max(F.when(hit, count)).alias(f"hi{d}"))
    return aggs


def weekday_means() -> Column:
    """Array of the seven truncated weekday means, 0 where a weekday has no sale."""
    return F.array(*[F.coalesce(truncated_mean(F.col(f"s{d}"), F.col(f"n{d}")), F.lit(0)) for d in range(1, 8)])


def _by_weekday(values: Column, dw: Column) -> Column:
    return F.element_at(values, dw)


def week_days(week_start: Column) -> Column:
    """The seven dates of the week starting at ``week_start``."""
    return F.sequence(week_start, F.date_add(week_start, 6))


def check_window(first_plan_day: object, first_analyze_day: object) -> tuple[_dt.date, _dt.date | None]:
    plan_day = parse_date(first_plan_day)
    analyze_day = parse_date(first_analyze_day)
    if analyze_day is not None and analyze_day >= plan_day:
        raise ValueError(f"first_analyze_day {analyze_day} must be before first_plan_day {plan_day}")
    return plan_day, analyze_day


def history_window(valid_sale: DataFrame, first_plan_day: _dt.date, first_analyze_day: _dt.date | None) -> DataFrame:
    rows = valid_sale.where(F.col("sale_date") < F.lit(first_plan_day))
    if first_analyze_day is not None:
        rows = rows.where(F.col("sale_date") >= F.lit(first_analyze_day))
    return rows


def weekly_forecast(valid_sale: DataFrame, first_plan_day: object, first_analyze_day: object = "default",
                    product_id: int | None = None, branch_id: int | None = None) -> DataFrame:
    """Seven forecast rows per pair with history in ``first_analyze_day``..``first_plan_day - 1``.

    ``first_analyze_day`` defaults to 35 days before the plan day; None uses all
    earlier history.  Returns the sales_plan columns without ``planned_at``.
    """
    plan_day = parse_date(first_plan_day)
    if first_analyze_day == "default":
        first_analyze_day = plan_day - _dt.timedelta(days=HISTORY_DAYS)
    plan_day, analyze_day = check_window(plan_day, first_analyze_day)
    rows = filter_scope(history_window(valid_sale, plan_day, analyze_day), product_id, branch_id)
    profile = rows.groupBy(*PAIR).agg(*weekday_aggregates(F.col("sale_date"), F.col("sale_count")))
    means = profile.select(*PAIR, weekday_means().alias("_means"))
    days = means.select(*PAIR, "_means", F.explode(week_days(F.lit(plan_day))).alias("sale_plan_date"))
    dw = iso_weekday(F.col("sale_plan_date"))
    return days.select(
        *PAIR, "sale_plan_date", dw.alias("dw"), _by_weekday(F.col("_means"), dw).cast("int").alias("sale_plan_count")
    )


def forecast_band(valid_sale: DataFrame, first_plan_day: object, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Low (minimum), mid (truncated mean) and high (maximum) per plan day, 0 without history."""
    plan_day = parse_date(first_plan_day)
    rows = history_window(valid_sale, plan_day, plan_day - _dt.timedelta(days=history_days))
    profile = rows.groupBy(*PAIR).agg(*weekday_aggregates(F.col("sale_date"), F.col("sale_count"), with_range=True))
    lows = F.array(*[F.coalesce(F.col(f"lo{d}"), F.lit(0)) for d in range(1, 8)])
    highs = F.array(*[F.coalesce(F.col(f"hi{d}"), F.lit(0)) for d in range(1, 8)])
    arrays = profile.select(*PAIR, weekday_means().alias("_mid"), lows.alias("_low"), highs.alias("_high"))
    days = arrays.select("*", F.explode(week_days(F.lit(plan_day))).alias("sale_plan_date"))
    dw = iso_weekday(F.col("sale_plan_date"))
    return days.select(
        *PAIR, "sale_plan_date", dw.alias("dw"),
        _by_weekday(F.col("_low"), dw).cast("int").alias("low"),
        _by_weekday(F.col("_mid"), dw).cast("int").alias("mid"),
        _by_weekday(F.col("_high"), dw).cast("int").alias("high"),
    )


def multi_week_forecast(valid_sale: DataFrame, week_starts: Sequence[_dt.date]) -> DataFrame:
    """Forecast rows for several plan weeks, each from its own 35 days of history."""
    means = F.array(*[mean_before(day, HISTORY_WEEKS) for day in range(7)])
    days = past_weeks(valid_sale, week_starts, HISTORY_WEEKS).select("plan_week_start", *PAIR, F.posexplode(means).alias("_day", "sale_plan_count"))
    date = F.date_add("plan_week_start", F.col("_day"))
    return days.select("plan_week_start", *PAIR, date.alias("sale_plan_date"), iso_weekday(date).alias("dw"), "sale_plan_count")


def forecast_backtest(valid_sale: DataFrame, week_starts: Sequence[_dt.date]) -> DataFrame:
    """Week-by-week error of the weekday-mean forecast against valid sales."""
    pairs = [(mean_before(day, HISTORY_WEEKS), F.coalesce(F.col("counts")[day], F.lit(0))) for day in range(7)]
    zero = F.lit(0).cast("long")
    per_pair = past_weeks(valid_sale, week_starts, HISTORY_WEEKS).select(
        "plan_week_start",
        sum((planned for planned, _ in pairs), zero).alias("_planned"),
        sum((actual for _, actual in pairs), zero).alias("_actual"),
        sum((F.abs(planned - actual) for planned, actual in pairs), zero).alias("_abs"),
    )
    weekly = per_pair.groupBy("plan_week_start").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("_planned").cast("long").alias("planned_units"),
        F.sum("_actual").cast("long").alias("actual_units"),
        F.sum("_abs").cast("long").alias("abs_error"),
    )
    return weekly.select(
        "plan_week_start", "series", "planned_units", "actual_units", "abs_error",
        F.when(F.col("actual_units") != 0, F.col("abs_error") / F.col("actual_units")).alias("wape"),
    )


def planning_week(series: DataFrame, first_plan_day: object) -> DataFrame:
    """Each distinct product-store pair of ``series`` on the seven days from ``first_plan_day``."""
    plan_day = parse_date(first_plan_day)
    pairs = series.select(*PAIR).distinct()
    days = pairs.select(*PAIR, F.explode(week_days(F.lit(plan_day))).alias("sale_plan_date"))
    return days.select(*PAIR, "sale_plan_date", iso_weekday(F.col("sale_plan_date")).alias("dw"))
