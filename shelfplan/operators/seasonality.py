"""Weekday, month and trend effects in the daily sales of each product, by least squares.

The equations of a product need only 20 sums over its sales, which Spark adds up before
the shuffle; days without sales add nothing to them.  The other half of the equations
depends on the calendar alone.  Solving them is a small dense problem per product, done
with numpy on batches of products.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.dates import iso_weekday

TERMS = [*(f"weekday_{d}" for d in range(1, 8)), *(f"month_{m}" for m in range(2, 13)), "trend"]


@functools.lru_cache(maxsize=4096)
def _inverse(first: int, days: int) -> np.ndarray:
    """The inverted calendar half of the equations for ``days`` days from day number ``first`` (0 = 1970-01-01)."""
    number = np.arange(first, first + days)
    weekday = (number + 3) % 7  # 1970-01-01 was a Thursday
    month = number.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12
    x = np.column_stack([weekday[:, None] == np.arange(7), month[:, None] == np.arange(1, 12), np.arange(days) / days]).astype(float)
    return np.linalg.inv(x.T @ x)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for product, first, days, sums in zip(*(column.to_pylist() for column in batch.columns)):
            sums = np.array(sums, float)
            sums[-1] /= days
            effects = _inverse(first, days) @ sums
            effects[-1] /= days
            yield pa.RecordBatch.from_arrays(
                [pa.array([product] * len(TERMS), pa.int64()), pa.array(TERMS), pa.array(effects)], names=["product_id", "term", "effect"])


def calendar_effects(valid_sale: DataFrame, least_days: int = 365) -> DataFrame:
    """(product_id, term, effect): the 19 values that explain a product's daily units over all stores best.

    A day's units are the level of its weekday, plus the effect of its month (January: 0),
    plus the trend times the days since the product's first sale row.  Days without sales
    count as 0.  Products with less than ``least_days`` days of history are left out.
    """
    day, units = F.unix_date("sale_date"), F.coalesce(F.col("sale_count").cast("long"), F.lit(0))
    weekdays = [F.sum(F.when(iso_weekday(F.col("sale_date")) == d, units).otherwise(0)) for d in range(1, 8)]
    months = [F.sum(F.when(F.month("sale_date") == m, units).otherwise(0)) for m in range(2, 13)]
    sums = valid_sale.groupBy("product_id").agg(
        F.min(day).alias("first"), (F.max(day) - F.min(day) + 1).alias("days"),
        F.array(*weekdays, *months, F.sum(units * day) - F.min(day) * F.sum(units)).alias("sums"))
    return sums.where(F.col("days") >= least_days).mapInArrow(_solve, "product_id long, term string, effect double")
