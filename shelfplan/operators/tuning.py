"""The weekly forecast with the weekday statistic that served each product and store best."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.boxes import int_div
from shelfplan.functions.dates import iso_weekday, parse_date
from shelfplan.operators.forecast import HISTORY_DAYS
from shelfplan.operators.weeks import PAIR, before, known_weeks, truncated_mean_before

#: In the order in which ties are decided.
METHODS = ("mean", "every_day", "low", "high")


def _forecasts(day: int) -> list[Column]:
    """What each method says for weekday ``day``; 0 without sales in the window."""
    total = int_div(before(F.sum, day), F.lit(HISTORY_DAYS // 7))
    return [truncated_mean_before(day), *[F.coalesce(value, F.lit(0)) for value in (total, before(F.min, day), before(F.max, day))]]


def self_tuning_forecast(valid_sale: DataFrame, first_plan_day: object, trial_weeks: int = 8) -> DataFrame:
    """Forecast of the week from ``first_plan_day`` (a Thursday), each pair by its best method.

    All methods forecast the ``trial_weeks`` weeks before as they would have at the time;
    the smallest sum of absolute errors wins.  Returns the plan columns and ``method``.
    """
    day = parse_date(first_plan_day)
    if day.isoweekday() != 4:
        raise ValueError(f"plan weeks start on Thursdays, not on {day}")
    first_trial = day - _dt.timedelta(days=7 * trial_weeks)
    history = valid_sale.where(F.col("sale_date") < F.lit(day))
    weeks = known_weeks(history, first_trial - _dt.timedelta(days=HISTORY_DAYS), day)
    forecasts = weeks.select(*PAIR, "week", "recent", *[F.coalesce(f"a{i}", F.lit(0)).alias(f"a{i}") for i in range(7)],
                             *[value.alias(f"{name}{i}") for i in range(7) for name, value in zip(METHODS, _forecasts(i))])
    trials = Window.partitionBy(*PAIR).orderBy("week").rowsBetween(-trial_weeks, -1)
    errors = F.array(*[
        F.struct(F.coalesce(F.sum(sum((F.abs(F.col(f"{name}{i}") - F.col(f"a{i}")) for i in range(1, 7)), F.abs(F.col(f"{name}0") - F.col("a0")))).over(trials), F.lit(0)).alias("error"),
                 F.lit(turn).alias("turn"))
        for turn, name in enumerate(METHODS)])
    plans = F.array(*[F.array(*[F.col(f"{name}{i}") for i in range(7)]) for name in METHODS])
    chosen = forecasts.select(*PAIR, "week", "recent", plans.alias("_plans"), F.array_min(errors)["turn"].alias("_turn"))
    planned = chosen.where((F.col("week") == F.lit(day)) & F.col("recent"))
    days = planned.select(*PAIR, "week", F.element_at(F.array(*[F.lit(name) for name in METHODS]), F.col("_turn") + 1).alias("method"),
                          F.posexplode(F.element_at("_plans", F.col("_turn") + 1)).alias("_i", "_count"))
    date = F.date_add("week", F.col("_i"))
    return days.select(*PAIR, date.alias("sale_plan_date"), iso_weekday(date).alias("dw"), "method", F.col("_count").cast("int").alias("sale_plan_count"))
