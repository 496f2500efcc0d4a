"""Safety stock from how far past forecasts fell short."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.boxes import int_div
from shelfplan.operators.forecast import HISTORY_DAYS
from shelfplan.operators.weeks import PAIR, known_weeks, truncated_mean_before


def safety_stock(valid_sale: DataFrame, week_starts: Sequence[_dt.date], service_percent: int = 95, cover: int = 3) -> DataFrame:
    """The fewest extra units per pair with which deliveries would have met sales often enough.

    For every week of ``week_starts`` (Thursdays) and every run of ``cover`` days in it, the
    miss is what was sold beyond the forecast made just before the week.  The safety stock
    covers at least ``service_percent`` of a pair's misses; ranks are compared as whole numbers.
    """
    if not 0 < service_percent <= 100 or not 1 <= cover <= 7:
        raise ValueError("the service level is a percentage above 0, and the cover 1 to 7 days")
    starts = sorted(set(week_starts))
    weeks = known_weeks(valid_sale, starts[0] - _dt.timedelta(days=HISTORY_DAYS), starts[-1])
    errors = weeks.select(*PAIR, "week", "recent", *[
        (F.coalesce(f"a{i}", F.lit(0)) - truncated_mean_before(i)).alias(f"e{i}") for i in range(7)])
    misses = F.array(*[sum((F.col(f"e{i + k}") for k in range(1, cover)), F.col(f"e{i}")) for i in range(8 - cover)])
    used = errors.where("recent").where(F.col("week").isin(starts))
    grouped = used.groupBy(*PAIR).agg(F.sort_array(F.flatten(F.collect_list(misses))).alias("_misses"))  # at most five a week
    windows = F.size("_misses").cast("long")
    rank = int_div(windows * service_percent + 99, F.lit(100)).cast("int")
    return grouped.select(*PAIR, windows.alias("windows"),
                          F.greatest(F.lit(0), F.element_at("_misses", rank)).cast("long").alias("safety_stock"))
