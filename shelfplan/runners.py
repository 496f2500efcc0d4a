"""Ready-made runs of each query over a folder of the seven tables.

Every function takes ``(spark, data_dir)``: it reads the tables it needs from
``data_dir`` with their declared schemas, applies the operator with the
standard parameters of the weekly and daily planning cycle, and returns the
result as a lazy DataFrame.  Use the operators in ``shelfplan.operators`` and
the jobs in ``shelfplan.plans`` directly for other parameters.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan import schemas
from shelfplan.functions.dates import weekly_starts
from shelfplan.operators import (
    allocation,
    analytics,
    approx,
    audits,
    dimensions,
    forecast,
    intermittent,
    latest,
    learned,
    openings,
    quality,
    reconcile,
    replay,
    reports,
    safety,
    seasonality,
    shifts,
    shipments,
    sold_out,
    spelling,
    stats,
    stock,
    transfers,
)
from shelfplan.operators import store_groups as grouping
from shelfplan.plans import ingest, jobs
from shelfplan.session import work_dir
from shelfplan.sources import store
from shelfplan.sources.tables import preview_rows as _preview, read_table

# Standard parameters of the planning cycle over the stored history
# (2023-01-02 to 2024-12-29): the last plan week starts Thursday 2024-12-26.
PLAN_DAY = _dt.date(2024, 12, 26)
FIRST_DAY = _dt.date(2024, 12, 26)
DAY_COUNT = 3
AS_OF = _dt.date(2024, 12, 25)
LAST_HISTORY_DAY = _dt.date(2024, 12, 29)
LAST_RUN = _dt.datetime(2024, 12, 25, 20, 0, tzinfo=_dt.timezone.utc)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _valid(spark: SparkSession, data_dir: str, name: str, full: bool = False) -> DataFrame:
    """Valid rows; unless ``full``, only key, load time and count are read."""
    return latest.valid_rows(_t(spark, data_dir, name), name, keep=None if full else ())


def _busiest_product(sale: DataFrame) -> int:
    """The product with the most stored sale rows (smallest id on a tie)."""
    row = sale.groupBy("product_id").count().orderBy(F.col("count").desc(), "product_id").first()
    return int(row["product_id"])


def weekday_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.weekday_sales_stats(_valid(spark, data_dir, "sale", full=True))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sales_summary(_valid(spark, data_dir, "sale"), "2024-01-01", LAST_HISTORY_DAY)


def table_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "product")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _preview(_t(spark, data_dir, "sale"), 8)


def product_packaging(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.product_packaging(_t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"))


def named_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.named_sales(_valid(spark, data_dir, "sale", full=True), _t(spark, data_dir, "product"),
                                  _t(spark, data_dir, "branch"))


def shipment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.shipment_units(_valid(spark, data_dir, "load_plan"), _t(spark, data_dir, "product"),
                                     _t(spark, data_dir, "box_type"), _t(spark, data_dir, "branch"))


def planning_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.planning_week(_t(spark, data_dir, "sale"), PLAN_DAY)


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_on_hand(latest.kept_snapshots(_t(spark, data_dir, "remain")),
                               _valid(spark, data_dir, "sale"), AS_OF)


def horizon_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipments.horizon_demand(_valid(spark, data_dir, "sales_plan"), FIRST_DAY, DAY_COUNT)


def weekly_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the forecast of the plan week from 2024-12-26 in a copy of the stored plans; the rows written."""
    path = _plan_copy(spark, data_dir, "sales_plan")
    return jobs.weekly_forecast_job(spark, _t(spark, data_dir, "sale"), path, PLAN_DAY, run_time=RUN_TIME).drop("planned_at")


def daily_shipment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the shipments for deliveries from 2024-12-26 in a copy of the stored ones; the rows computed."""
    path = _plan_copy(spark, data_dir, "load_plan")
    tables = {n: _t(spark, data_dir, n) for n in ("sale", "remain", "sales_plan", "product", "box_type")}
    return jobs.daily_shipment_job(spark, tables, path, FIRST_DAY, DAY_COUNT, run_time=RUN_TIME)


def actual_vs_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sale = _t(spark, data_dir, "sale")
    return reports.actual_vs_forecast(
        latest.valid_sale(sale), _valid(spark, data_dir, "sales_plan", full=True), _t(spark, data_dir, "product"),
        _t(spark, data_dir, "branch"), _busiest_product(sale),
    )


def stock_forecast_shipment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sale = _t(spark, data_dir, "sale")
    return reports.stock_forecast_shipment(
        _valid(spark, data_dir, "remain"), _valid(spark, data_dir, "sales_plan"), _valid(spark, data_dir, "load_plan"),
        _t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"), _t(spark, data_dir, "branch"),
        _busiest_product(sale), FIRST_DAY, DAY_COUNT,
    )


def _compacted(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = _plan_copy(spark, data_dir, name)
    stored = jobs.read_plan_store(spark, path, name)
    store.rewrite_all(spark, path, latest.valid_rows(stored, name), schemas.SCHEMAS[name], schemas.FACTS[name][0][-1])
    return jobs.read_plan_store(spark, path, name)


def latest_sales_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the stored forecasts with one row per key, and read it back."""
    return _compacted(spark, data_dir, "sales_plan")


def latest_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the stored shipments with one row per key, and read it back."""
    return _compacted(spark, data_dir, "load_plan")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast_accuracy(_valid(spark, data_dir, "sales_plan"), _valid(spark, data_dir, "sale"),
                                       LAST_HISTORY_DAY)


BACKTEST_WEEKS = weekly_starts("2024-07-04", "2024-12-19")
BACKFILL_WEEKS = weekly_starts("2024-07-04", "2024-12-26")
KPI_WEEKS = weekly_starts("2024-12-05", "2024-12-26")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_backtest(_valid(spark, data_dir, "sale"), BACKTEST_WEEKS)


def forecast_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the forecasts of the plan weeks 2024-07-04 to 2024-12-26 in a copy of the stored plans; the rows written."""
    path = _plan_copy(spark, data_dir, "sales_plan")
    return jobs.forecast_backfill_job(spark, _t(spark, data_dir, "sale"), path, BACKFILL_WEEKS[0], BACKFILL_WEEKS[-1], run_time=RUN_TIME)


def shipment_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.shipment_volume_by_day(_valid(spark, data_dir, "load_plan"), _t(spark, data_dir, "product"),
                                            _t(spark, data_dir, "box_type"))


def shipment_by_branch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.shipment_by_branch_day(_valid(spark, data_dir, "load_plan"), _t(spark, data_dir, "product"),
                                            _t(spark, data_dir, "box_type"))


def box_type_demand_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.box_type_demand_week(_valid(spark, data_dir, "sales_plan"), _t(spark, data_dir, "product"),
                                          _t(spark, data_dir, "box_type"))


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sell_through(_valid(spark, data_dir, "load_plan"), _valid(spark, data_dir, "sale"),
                                  _t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"),
                                  "2024-12-16", LAST_HISTORY_DAY)


def weekly_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_sales_totals(_valid(spark, data_dir, "sale"))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_rollup(_valid(spark, data_dir, "sale"))


def weekday_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_sales_pivot(_valid(spark, data_dir, "sale"))


def branch_week_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.branch_week_kpis(
        _valid(spark, data_dir, "sales_plan"), _valid(spark, data_dir, "sale"), _valid(spark, data_dir, "load_plan"),
        _t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"), KPI_WEEKS,
    )


def plan_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.sales_plan_change_audit(_t(spark, data_dir, "sales_plan"))


def load_plan_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.load_plan_change_audit(_t(spark, data_dir, "load_plan"))


def plan_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.plan_coverage_gaps(_valid(spark, data_dir, "sale"), _valid(spark, data_dir, "sales_plan"),
                                        _t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"), PLAN_DAY)


def weekday_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.weekday_mismatch_audit(_t(spark, data_dir, "sale"))


def sales_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.sales_duplicate_audit(_t(spark, data_dir, "sale"))


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = {name: _t(spark, data_dir, name) for name in ("sale", "remain", "sales_plan", "load_plan")}
    return audits.orphan_reference_audit(facts, _t(spark, data_dir, "product"), _t(spark, data_dir, "branch"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrival_report(_t(spark, data_dir, "sale"))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfplan.schemas import TABLES

    return quality.data_quality_profile({name: _t(spark, data_dir, name) for name in TABLES})


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_names(_t(spark, data_dir, "product"), _t(spark, data_dir, "branch"))


def validate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.validate_catalogue(_t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"),
                                     _t(spark, data_dir, "branch"))


def moving_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.moving_average_sales(_valid(spark, data_dir, "sale"), "2024-12-01", LAST_HISTORY_DAY)


def zero_sale_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zero_sale_share(_valid(spark, data_dir, "sale"))


def demand_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.demand_class(_valid(spark, data_dir, "sale"), "2024-01-01", LAST_HISTORY_DAY)


def new_series_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.new_series_detection(_valid(spark, data_dir, "sale"), PLAN_DAY)


def assortment_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.assortment_per_branch(_valid(spark, data_dir, "sale"))


def top_products_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_per_branch(_valid(spark, data_dir, "sale"), "2024-12-02", LAST_HISTORY_DAY, 10)


def top_branches_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_branches_per_product(_valid(spark, data_dir, "sale"), "2024-12-02", LAST_HISTORY_DAY, 5)


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_band(_valid(spark, data_dir, "sale"), PLAN_DAY)


def daily_stock_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.daily_stock(latest.kept_snapshots(_t(spark, data_dir, "remain")), _valid(spark, data_dir, "sale"),
                             "2024-12-01", LAST_HISTORY_DAY)


def stale_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stale_snapshot_report(latest.kept_snapshots(_t(spark, data_dir, "remain")),
                                       _valid(spark, data_dir, "sale"), AS_OF, 14)


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stockout_days(latest.kept_snapshots(_t(spark, data_dir, "remain")), "2024-10-01", LAST_HISTORY_DAY)


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.days_of_cover(latest.kept_snapshots(_t(spark, data_dir, "remain")),
                                   _valid(spark, data_dir, "sale"), _valid(spark, data_dir, "sales_plan"), PLAN_DAY)


def implied_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.implied_receipts(latest.kept_snapshots(_t(spark, data_dir, "remain")),
                                  _valid(spark, data_dir, "sale"))


def negative_stock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.negative_stock_audit(_valid(spark, data_dir, "remain", full=True))


def multi_day_shipment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipments.multi_day_schedule(
        _valid(spark, data_dir, "sales_plan"), latest.kept_snapshots(_t(spark, data_dir, "remain")),
        _valid(spark, data_dir, "sale"), _t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"),
        FIRST_DAY, 3, 3,
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_series(_valid(spark, data_dir, "sale"))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_sales_quantiles(_valid(spark, data_dir, "sale"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_products_by_share(_valid(spark, data_dir, "sale"))


def learned_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learned.learned_forecast(_valid(spark, data_dir, "sale"), "2024-12-19", sale=_t(spark, data_dir, "sale"))


def ingest_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sale feed into a new clean table and quarantine; the clean rows."""
    return ingest.ingest_sales_feed(spark, *[_t(spark, data_dir, n) for n in ("sale", "product", "branch")],
                                    _fresh_store(spark, "sale"), _fresh_store(spark, "sale-quarantine"))


def ingest_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot feed into a new clean table and quarantine; the clean rows."""
    return ingest.ingest_stock_snapshots(spark, *[_t(spark, data_dir, n) for n in ("remain", "product", "branch")],
                                         _fresh_store(spark, "remain"), _fresh_store(spark, "remain-quarantine"))


def incremental_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the week of 2024-12-26 in a copy of the stored plans for pairs with history loaded after 2024-12-25 20:00 UTC."""
    path = _plan_copy(spark, data_dir, "sales_plan")
    rows = jobs.incremental_forecast_job(spark, _t(spark, data_dir, "sale"), path, PLAN_DAY, LAST_RUN, run_time=RUN_TIME)
    return rows.drop("planned_at")


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss per store over the stored shipment period, 2024-12-16 to 2024-12-29."""
    return analytics.stock_reconciliation(
        latest.kept_snapshots(_t(spark, data_dir, "remain")), _valid(spark, data_dir, "sale"),
        _valid(spark, data_dir, "load_plan"), _t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"),
        "2024-12-16", LAST_HISTORY_DAY,
    )


def _busiest_pair(sale: DataFrame) -> tuple[int, int]:
    """The product and store with the most stored sale rows (smallest ids on a tie)."""
    row = sale.groupBy("product_id", "branch_id").count().orderBy(
        F.col("count").desc(), "product_id", "branch_id").first()
    return int(row["product_id"]), int(row["branch_id"])


def filter_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sale rows of the product with the most rows."""
    from shelfplan.operators.filters import filter_product as keep_product

    sale = _t(spark, data_dir, "sale")
    return keep_product(sale, _busiest_product(sale))


def filter_nonzero_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sale rows with a known, non-zero count."""
    from shelfplan.operators.filters import filter_nonzero_sales as keep_nonzero

    return keep_nonzero(_t(spark, data_dir, "sale"))


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sale rows of the busiest product and store, any weekday."""
    from shelfplan.operators.filters import filter_scope as keep_scope

    sale = _t(spark, data_dir, "sale")
    product_id, branch_id = _busiest_pair(sale)
    return keep_scope(sale, product_id, branch_id, None)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored plan rows dated 2024-12-26 to 2024-12-28, given in the compact date spelling."""
    from shelfplan.operators.filters import filter_date_range as keep_dates

    return keep_dates(_t(spark, data_dir, "sales_plan"), "sale_plan_date", "20241226", "20241228")


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan week from 2024-12-26 forecast from all earlier history, not only 35 days."""
    return forecast.weekly_forecast(_valid(spark, data_dir, "sale"), PLAN_DAY, None)


RUN_TIME = _dt.datetime(2024, 12, 25, 21, 0, tzinfo=_dt.timezone.utc)


def _fresh_store(spark: SparkSession, label: str) -> str:
    return f"{work_dir(spark)}/stores/{label}-{uuid.uuid4().hex}"


def _plan_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new partitioned store that holds the stored plans of table ``name``."""
    path = _fresh_store(spark, name)
    store.seed_store(spark, _t(spark, data_dir, name), path, schemas.SCHEMAS[name], schemas.FACTS[name][0][-1])
    return path


def write_sales_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weekly forecast into a copy of the stored plans and read the table back."""
    path = _plan_copy(spark, data_dir, "sales_plan")
    jobs.weekly_forecast_job(spark, _t(spark, data_dir, "sale"), path, PLAN_DAY, run_time=RUN_TIME)
    return jobs.read_plan_store(spark, path, "sales_plan")


def write_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the day's shipments into a copy of the stored shipments and read the table back."""
    path = _plan_copy(spark, data_dir, "load_plan")
    tables = {n: _t(spark, data_dir, n) for n in ("sale", "remain", "sales_plan", "product", "box_type")}
    jobs.daily_shipment_job(spark, tables, path, FIRST_DAY, DAY_COUNT, run_time=RUN_TIME)
    return jobs.read_plan_store(spark, path, "load_plan")


def forecast_accuracy_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stored forecasts per ISO weekday, up to the last day of history."""
    return analytics.forecast_accuracy_by_weekday(_valid(spark, data_dir, "sales_plan"),
                                                  _valid(spark, data_dir, "sale"), LAST_HISTORY_DAY)


def shipment_recompute_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored shipments whose box count a recomputation (three days of cover) does not reproduce."""
    return shipments.shipment_recompute_diff(
        _valid(spark, data_dir, "load_plan"), _valid(spark, data_dir, "sales_plan"),
        latest.kept_snapshots(_t(spark, data_dir, "remain")), _valid(spark, data_dir, "sale"),
        _t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"), 3,
    )


def shipment_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the next three days' planned demand that stock plus each stored shipment covers, per store and day."""
    return shipments.shipment_fill_rate(
        _valid(spark, data_dir, "load_plan"), _valid(spark, data_dir, "sales_plan"),
        latest.kept_snapshots(_t(spark, data_dir, "remain")), _valid(spark, data_dir, "sale"),
        _t(spark, data_dir, "product"), _t(spark, data_dir, "box_type"), 3,
    )


def scarce_supply_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored shipments shared out so that no product ships more boxes a day than it needs on average."""
    return allocation.scarce_supply_allocation(_valid(spark, data_dir, "load_plan"))


def new_store_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of each store opened since the history began, for its first three days."""
    return openings.new_store_first_delivery(_valid(spark, data_dir, "sale"), _t(spark, data_dir, "product"),
                                             _t(spark, data_dir, "box_type"))


def replenishment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost sales and surplus stock per pair, had the planning rules run since the first full history window."""
    sale = latest.valid_rows(_t(spark, data_dir, "sale"), "sale", keep=(), by=["product_id"])
    return replay.replenishment_replay(sale, _t(spark, data_dir, "product"),
                                       _t(spark, data_dir, "box_type"), "2023-02-09", LAST_HISTORY_DAY)


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers between stores before the deliveries from 2024-12-26, for three days of planned sales."""
    return transfers.stock_transfer_plan(_valid(spark, data_dir, "sales_plan"), latest.kept_snapshots(_t(spark, data_dir, "remain")),
                                         _valid(spark, data_dir, "sale"), FIRST_DAY, DAY_COUNT)


def sold_out_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per product, store and weekday had shelves never been empty, over the whole history."""
    return sold_out.sold_out_demand(_valid(spark, data_dir, "sale"), latest.kept_snapshots(_t(spark, data_dir, "remain")))


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra units with which three-day deliveries would have met sales in 95% of cases since July 2024."""
    return safety.safety_stock(_valid(spark, data_dir, "sale"), BACKTEST_WEEKS, 95, DAY_COUNT)


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast from 2024-12-26 for pairs that sell now and then."""
    return intermittent.intermittent_forecast(_valid(spark, data_dir, "sale"), PLAN_DAY)


def demand_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting changes in the sales level of each pair over the whole history."""
    return shifts.demand_shift_alerts(_valid(spark, data_dir, "sale"))


def self_tuning_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the plan week from 2024-12-26, each pair forecast by its best method, in a copy of the stored plans."""
    path = _plan_copy(spark, data_dir, "sales_plan")
    return jobs.self_tuning_forecast_job(spark, _t(spark, data_dir, "sale"), path, PLAN_DAY, run_time=RUN_TIME).drop("dw")


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan week from 2024-12-26, adding up to the weekly sales of every product and every store."""
    return reconcile.reconciled_forecast(_valid(spark, data_dir, "sale"), PLAN_DAY)


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month and trend effects in each product's daily sales over the whole history."""
    return seasonality.calendar_effects(_valid(spark, data_dir, "sale"))


def store_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most five groups of stores with similar weekday profiles."""
    return grouping.store_groups(_valid(spark, data_dir, "sale"), 5)


def misspelt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and store names that differ by one or two characters."""
    return spelling.misspelt_names({name: _t(spark, data_dir, name) for name in ("product", "branch")})
