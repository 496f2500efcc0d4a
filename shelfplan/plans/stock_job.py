"""A daily stock table kept up to date without rescanning the sale history.

The table holds, per day and pair, the estimated stock at the end of the day,
the snapshot it rests on, and the unfloored stock (``open_count``) from which
the next day continues.  A run for ``start``..``end`` reads the stored state
at the end of ``start - 1`` and only the snapshots and sales dated ``start``
to ``end``; without a stored state for that day it computes from the whole
history once.

Choose ``start`` no later than the earliest date of any fact loaded since the
previous run (``earliest_changed_day``): late sales and recounts then fall
inside the recomputed range, and the result equals a computation from the
whole history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from shelfplan.functions.dates import instant_lit, parse_date
from shelfplan.operators import latest, stock
from shelfplan.sources import store

DAILY_STOCK = StructType([
    StructField("product_id", LongType()), StructField("branch_id", LongType()),
    StructField("stock_date", DateType()), StructField("snapshot_date", DateType()),
    StructField("stock_count", LongType()), StructField("open_count", LongType()),
])


def earliest_changed_day(sale: DataFrame, remain: DataFrame, loaded_after: object) -> _dt.date | None:
    """The earliest fact date among sale and remain rows loaded after ``loaded_after``."""
    moment = instant_lit(loaded_after)
    days = (
        sale.where(F.col("loaded_at") > moment).select(F.col("sale_date").alias("d"))
        .unionByName(remain.where(F.col("loaded_at") > moment).select(F.col("remain_date").alias("d")))
    )
    return days.agg(F.min("d")).first()[0]


def _stored_day(spark: SparkSession, path: str, day: _dt.date) -> DataFrame | None:
    if not store.store_exists(spark, f"{path}/stock_date={day.isoformat()}"):
        return None
    return store.read_store(spark, path, DAILY_STOCK, "stock_date").where(F.col("stock_date") == F.lit(day))


def daily_stock_job(spark: SparkSession, remain: DataFrame, sale: DataFrame, path: str, start: object,
                    end: object) -> DataFrame:
    """Compute and store the daily stock for ``start``..``end``; returns the stored rows of those days."""
    first, last = parse_date(start), parse_date(end)
    seed = _stored_day(spark, path, first - _dt.timedelta(days=1))
    if seed is not None:
        seed = store.stage(seed.select("product_id", "branch_id", "snapshot_date", "open_count"), spark, "stock-seed")
    rows = stock.daily_stock(latest.kept_snapshots(remain), latest.valid_sale(sale), first, last, seed=seed,
                             with_open_count=True)
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return store.replace_rows(spark, path, rows, DAILY_STOCK, "stock_date", days)


def stored_stock(spark: SparkSession, path: str, day: object) -> DataFrame:
    """Stock at the end of ``day`` from the daily stock table (for ``shipment_plan(stock=...)``).

    Fails when the table has no partition for ``day``, rather than letting
    every pair look empty.
    """
    rows = _stored_day(spark, path, parse_date(day))
    if rows is None:
        raise ValueError(f"the daily stock table at {path} has no day {parse_date(day)}; run daily_stock_job first")
    return rows.select("product_id", "branch_id", "snapshot_date", "stock_count")
