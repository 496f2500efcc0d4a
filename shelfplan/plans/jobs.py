"""The planning jobs: compute, then store into the partitioned plan tables.

* ``weekly_forecast_job`` forecasts a plan week and replaces that week's
  stored sales_plan rows within the product and store scope.
* ``self_tuning_forecast_job`` does the same with the weekday statistic that
  served each pair best in recent weeks.
* ``daily_shipment_job`` computes the day's shipments and replaces the stored
  load_plan rows of the shipment date within the scope.
* ``forecast_backfill_job`` recomputes many plan weeks in a few passes; a
  restart goes on with the weeks not yet stored.
* ``incremental_forecast_job`` refreshes a stored week only for the pairs
  whose history gained late or corrected rows since the last run.
* ``compact_plan_store`` keeps only the latest run per key.

Written rows are stamped with the run time in ``planned_at``; pass
``run_time`` to make a re-run reproduce the same rows exactly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan import schemas
from shelfplan.functions.dates import instant_lit, parse_date, plan_days, weekly_starts
from shelfplan.operators import forecast, latest, shipments, tuning
from shelfplan.operators.filters import filter_scope
from shelfplan.sources import store


def _stamp(rows: DataFrame, run_time: object) -> DataFrame:
    stamp = instant_lit(run_time) if run_time is not None else F.current_timestamp()
    return rows.withColumn("planned_at", stamp)


def week_dates(first_plan_day: object) -> list[_dt.date]:
    start = parse_date(first_plan_day)
    return [start + _dt.timedelta(days=i) for i in range(7)]


def weekly_forecast_job(spark: SparkSession, sale: DataFrame, plan_store: str, first_plan_day: object,
                        first_analyze_day: object = "default", product_id: int | None = None,
                        branch_id: int | None = None, run_time: object = None) -> DataFrame:
    """Forecast the week from ``first_plan_day`` and store it in the sales_plan table at ``plan_store``."""
    rows = forecast.weekly_forecast(latest.valid_rows(sale, "sale", keep=()), first_plan_day, first_analyze_day, product_id, branch_id)
    stamped = _stamp(rows, run_time)
    return store.replace_rows(spark, plan_store, stamped, schemas.SALES_PLAN, "sale_plan_date",
                              week_dates(first_plan_day), product_id=product_id, branch_id=branch_id)


def self_tuning_forecast_job(spark: SparkSession, sale: DataFrame, plan_store: str, first_plan_day: object,
                             run_time: object = None) -> DataFrame:
    """Forecast the week from ``first_plan_day`` by each pair's best method and store it; returns the computed rows."""
    rows = store.stage(tuning.self_tuning_forecast(latest.valid_rows(sale, "sale", keep=()), first_plan_day), spark, "tuned")
    store.replace_rows(spark, plan_store, _stamp(rows.drop("method"), run_time), schemas.SALES_PLAN, "sale_plan_date",
                       week_dates(first_plan_day))
    return rows


def daily_shipment_job(spark: SparkSession, tables: dict[str, DataFrame], load_store: str, first_day: object,
                       day_count: int = 3, product_id: int | None = None, branch_id: int | None = None,
                       lead_days: int = 1, run_time: object = None, stock_table: str | None = None) -> DataFrame:
    """Compute shipments and store them in the load_plan table at ``load_store``.

    ``tables`` holds sale, remain, sales_plan, product and box_type.  With
    ``stock_table`` (a daily stock table kept by ``stock_job.daily_stock_job``
    through ``first_day - 1``) the stock is read from it instead of being
    rolled forward over the whole sale history.  Returns the computed rows,
    with demand, stock and need, of this run.
    """
    first, _ = plan_days(first_day, day_count)
    stock = None
    if stock_table is not None:
        from shelfplan.plans.stock_job import stored_stock

        stock = filter_scope(stored_stock(spark, stock_table, first - _dt.timedelta(days=1)), product_id, branch_id)
    result = shipments.shipment_plan(
        latest.valid_rows(tables["sales_plan"], "sales_plan", keep=()), latest.kept_snapshots(tables["remain"]),
        latest.valid_rows(tables["sale"], "sale", keep=()), tables["product"], tables["box_type"], first, day_count,
        product_id, branch_id, lead_days, stock=stock,
    )
    staged = store.stage(result, spark, "shipments")
    stored = _stamp(staged.select("product_id", "branch_id", "load_plan_date", "load_plan_box_count"), run_time)
    store.replace_rows(spark, load_store, stored, schemas.LOAD_PLAN, "load_plan_date",
                       [first - _dt.timedelta(days=int(lead_days))], product_id=product_id, branch_id=branch_id)
    return staged


def forecast_backfill_job(spark: SparkSession, sale: DataFrame, plan_store: str, first_week: object,
                          last_week: object, run_time: object = None, weeks_per_pass: int = 26) -> DataFrame:
    """Recompute and store every plan week from ``first_week`` through ``last_week``; returns their stored rows.

    ``weeks_per_pass`` weeks come out of one aggregation and go into one overwrite.  A
    restart with the same ``run_time`` skips the weeks that already hold rows of that run
    and goes on with the others.
    """
    starts = weekly_starts(first_week, last_week)
    store.finish_overwrites(spark, plan_store, schemas.SALES_PLAN, "sale_plan_date")
    dates = F.col("sale_plan_date").between(F.lit(starts[0]), F.lit(week_dates(starts[-1])[-1]))
    into_week = F.pmod(F.datediff("sale_plan_date", F.lit(starts[0])), F.lit(7))
    week = F.date_sub("sale_plan_date", into_week).alias("plan_week_start")
    left = starts
    if run_time is not None:
        stored = read_plan_store(spark, plan_store, "sales_plan").where(dates & (F.col("planned_at") == instant_lit(run_time)))
        done = {r[0] for r in stored.select(week).distinct().collect()}  # one value per week
        left = [start for start in starts if start not in done]
    for i in range(0, len(left), weeks_per_pass):
        weeks = left[i:i + weeks_per_pass]
        rows = forecast.multi_week_forecast(latest.valid_rows(sale, "sale", keep=()), weeks).drop("plan_week_start")
        store.replace_rows(spark, plan_store, _stamp(rows, run_time), schemas.SALES_PLAN, "sale_plan_date",
                           [day for start in weeks for day in week_dates(start)])
    written = read_plan_store(spark, plan_store, "sales_plan").where(dates)
    return written.select(week, "product_id", "branch_id", "sale_plan_date", "dw", "sale_plan_count")


def changed_pairs(sale: DataFrame, first_plan_day: object, last_run: object, history_days: int = 35) -> DataFrame:
    """Pairs with a sale row in the history window loaded after ``last_run``."""
    day = parse_date(first_plan_day)
    window = sale.where(
        (F.col("sale_date") >= F.lit(day - _dt.timedelta(days=history_days))) & (F.col("sale_date") < F.lit(day))
    )
    return window.where(F.col("loaded_at") > instant_lit(last_run)).select("product_id", "branch_id").distinct()


def incremental_forecast(sale: DataFrame, first_plan_day: object, pairs: DataFrame,
                         history_days: int = 35) -> DataFrame:
    """Forecast rows of the week for ``pairs`` only; equal to the full run's rows for them."""
    valid = latest.valid_rows(sale.join(pairs, ["product_id", "branch_id"], "left_semi"), "sale", keep=())
    day = parse_date(first_plan_day)
    return forecast.weekly_forecast(valid, day, day - _dt.timedelta(days=history_days))


def incremental_forecast_job(spark: SparkSession, sale: DataFrame, plan_store: str, first_plan_day: object,
                             last_run: object, run_time: object = None) -> DataFrame:
    """Replace the stored week only for pairs whose history changed since ``last_run``; returns their new rows."""
    pairs = store.stage(changed_pairs(sale, first_plan_day, last_run), spark, "changed")
    rows = _stamp(incremental_forecast(sale, first_plan_day, pairs), run_time)
    return store.replace_rows(spark, plan_store, rows, schemas.SALES_PLAN, "sale_plan_date",
                              week_dates(first_plan_day), scope=pairs)


def compact_plan_store(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rewrite a stored sales_plan or load_plan table keeping the latest run per key."""
    schema = schemas.SCHEMAS[table]
    date_col = schemas.FACTS[table][0][-1]
    compacted = latest.valid_rows(store.read_store(spark, path, schema, date_col), table)
    store.rewrite_all(spark, path, compacted, schema, date_col)
    return store.read_store(spark, path, schema, date_col)


def read_plan_store(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = schemas.SCHEMAS[table]
    return store.read_store(spark, path, schema, schemas.FACTS[table][0][-1])
