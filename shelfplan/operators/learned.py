"""A learned daily demand forecast that is fitted on past weeks by Spark.

For each pair and plan day the model blends four weekday features of the
35-day history window before the week:

* ``base``: the truncated mean of non-zero sales on that weekday (the weekly
  forecast itself);
* ``median``: the median of the five same-weekday days, a day without a sale
  counting as 0 (the value that minimises absolute error for a stable series);
* ``mean0``: the mean of those five days, zeros included;
* ``recent``: the mean daily units of the last 14 days.

The blend weights and an overall scale are chosen from a fixed grid by the
smallest total absolute error over all weeks before the plan week that have a
full history window.  Fitting is one grouped aggregation that scores every
candidate at once; applying it is a projection.  Only rows dated before the
plan day are read.
"""

from __future__ import annotations

import datetime as _dt
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.dates import parse_date
from shelfplan.operators.past_weeks import counts_before, mean_before, past_weeks, total

HISTORY_DAYS = 35
PAIR = ["product_id", "branch_id"]
FEATURES = ("base", "median", "mean0", "recent")


def candidate_blends() -> list[tuple[float, ...]]:
    """Weight grids over the features (halves summing to 1) times a scale."""
    steps = [0.0, 0.5, 1.0]
    weights = [w for w in itertools.product(steps, repeat=len(FEATURES)) if abs(sum(w) - 1.0) < 1e-9]
    return [w + (scale,) for w in weights for scale in (0.8, 0.9, 1.0)]


def _week_features(valid_sale: DataFrame, week_starts: list[_dt.date]) -> DataFrame:
    """Per (week, pair, plan day): the four features and the actual count."""
    weeks = HISTORY_DAYS // 7
    fortnight = total([F.col(f"before{k}")[day] for k in (1, 2) for day in range(7)])
    # The features are written once, for a day that is a column: seven copies of them make a
    # method that the JVM refuses to compile.
    days = past_weeks(valid_sale, week_starts, weeks).withColumn("recent", fortnight / 14.0).withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(6))))
    day = F.col("_day")
    counts = counts_before(day, weeks)
    median = F.sort_array(F.array(*[F.coalesce(count, F.lit(0)) for count in counts]))[weeks // 2]
    return days.select(
        F.col("plan_week_start").alias("week"), *PAIR, F.date_add("plan_week_start", day).alias("sale_plan_date"), "recent",
        mean_before(day, weeks).cast("double").alias("base"), median.cast("double").alias("median"),
        (total(counts) / weeks).alias("mean0"), F.coalesce(F.col("counts")[day], F.lit(0)).cast("double").alias("actual"))


def _prediction(blend: tuple[float, ...]) -> Column:
    *weights, scale = blend
    mix = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights) if w), F.lit(0.0))
    return F.greatest(F.lit(0.0), mix * float(scale))


def _best_blend(train: DataFrame) -> tuple[float, ...]:
    """The candidate blend with the smallest total absolute error on ``train``."""
    blends = candidate_blends()
    errors = train.agg(*[F.sum(F.abs(_prediction(b) - F.col("actual"))).alias(f"e{j}") for j, b in enumerate(blends)])
    row = errors.first()  # one row of len(blends) sums
    scores = [row[f"e{j}"] if row[f"e{j}"] is not None else float("inf") for j in range(len(blends))]
    return blends[min(range(len(blends)), key=scores.__getitem__)]


def _training_weeks(sale: DataFrame, day: _dt.date, train_weeks: int | None) -> list[_dt.date]:
    """Starts of the weeks before ``day`` that have a full history window, oldest first."""
    first = sale.where(F.col("sale_date") < F.lit(day)).agg(F.min("sale_date")).first()[0] or day
    full = max(0, ((day - first).days - HISTORY_DAYS) // 7)
    count = full if train_weeks is None else min(train_weeks, full)
    return [day - _dt.timedelta(days=7 * k) for k in range(count, 0, -1)]


def learned_forecast(valid_sale: DataFrame, first_plan_day: object, blend: tuple[float, ...] | None = None,
                     train_weeks: int | None = None, sale: DataFrame | None = None) -> DataFrame:
    """Predicted daily units for the seven days from ``first_plan_day``; fitted if no blend is given.

    By default every week with a full history window is used for fitting.  With the stored
    ``sale`` rows, the first day of the history is read from them, without picking valid rows.

    The features of all training weeks come out of one pass over the history; those
    of the plan week need only the 35 days before it.
    """
    day = parse_date(first_plan_day)
    history = valid_sale.where(F.col("sale_date") < F.lit(day))
    if blend is None:
        weeks = _training_weeks(valid_sale if sale is None else sale, day, train_weeks)
        blend = _best_blend(_week_features(history, weeks)) if weeks else candidate_blends()[0]
    return _week_features(history, [day]).select(*PAIR, "sale_plan_date", _prediction(blend).alias("predicted_count"))
