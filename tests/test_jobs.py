"""Storing jobs: scoped replacement, re-runs, empty results, compaction and ingest."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import scenario as S
from shelfplan import schemas
from shelfplan.operators import forecast, latest
from shelfplan.plans import ingest, jobs
from shelfplan.sources import store
from shelfplan.sources.tables import SchemaMismatch, read_table

RUN = dt.datetime(2020, 2, 5, 20, 0, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def t(spark):
    data = S.tables(spark)
    data["sales_plan"] = spark.createDataFrame(S.forecast_rows(), schemas.SALES_PLAN)
    return data


def test_weekly_job_rerun_equals_one_run(spark, t, scratch_dir):
    path = os.path.join(scratch_dir, "sales_plan")
    jobs.weekly_forecast_job(spark, t["sale"], path, S.PLAN_DAY, S.ANALYZE_DAY, run_time=RUN)
    once = rows_of(jobs.read_plan_store(spark, path, "sales_plan"))
    jobs.weekly_forecast_job(spark, t["sale"], path, S.PLAN_DAY, S.ANALYZE_DAY, run_time=RUN)
    assert rows_of(jobs.read_plan_store(spark, path, "sales_plan")) == once
    assert len(once) == 28


def test_weekly_job_scoped_run_keeps_other_pairs_and_weeks(spark, t, scratch_dir):
    path = os.path.join(scratch_dir, "sales_plan")
    store.seed_store(spark, t["sales_plan"], path, schemas.SALES_PLAN, "sale_plan_date")
    older = spark.createDataFrame([(9, 9, dt.date(2020, 1, 30), 4, 3, RUN)], schemas.SALES_PLAN)
    store.replace_rows(spark, path, older, schemas.SALES_PLAN, "sale_plan_date", [dt.date(2020, 1, 30)])
    later = RUN + dt.timedelta(days=1)
    jobs.weekly_forecast_job(spark, t["sale"], path, S.PLAN_DAY, S.ANALYZE_DAY, product_id=6, branch_id=3,
                             run_time=later)
    stored = jobs.read_plan_store(spark, path, "sales_plan")
    assert stored.count() == 29
    assert stored.where(F.col("planned_at") == F.lit(later)).count() == 7
    assert stored.where("product_id = 9").count() == 1


def test_weekly_job_empty_result_removes_scoped_rows(spark, t, scratch_dir):
    path = os.path.join(scratch_dir, "sales_plan")
    store.seed_store(spark, t["sales_plan"], path, schemas.SALES_PLAN, "sale_plan_date")
    no_sales = t["sale"].where("product_id = 6")
    jobs.weekly_forecast_job(spark, no_sales, path, S.PLAN_DAY, S.ANALYZE_DAY, product_id=2, run_time=RUN)
    stored = jobs.read_plan_store(spark, path, "sales_plan")
    assert stored.where("product_id = 2").count() == 0
    assert stored.where("product_id = 6").count() == 14
    jobs.weekly_forecast_job(spark, no_sales.where("false"), path, S.PLAN_DAY, S.ANALYZE_DAY, run_time=RUN)
    assert jobs.read_plan_store(spark, path, "sales_plan").count() == 0


def test_daily_job_scoped_and_empty_reruns(spark, t, scratch_dir):
    path = os.path.join(scratch_dir, "load_plan")
    out = jobs.daily_shipment_job(spark, t, path, S.PLAN_DAY, 3, run_time=RUN)
    assert out.count() == 4
    stored = jobs.read_plan_store(spark, path, "load_plan")
    assert sorted(stored.columns) == sorted(schemas.LOAD_PLAN.fieldNames())
    boxes = {(r["product_id"], r["branch_id"]): r["load_plan_box_count"] for r in stored.collect()}
    assert boxes == {k: v[5] for k, v in S.SHIPMENT.items()}
    jobs.daily_shipment_job(spark, t, path, S.PLAN_DAY, 3, product_id=2, run_time=RUN + dt.timedelta(hours=1))
    assert jobs.read_plan_store(spark, path, "load_plan").count() == 4
    without_2 = dict(t, sales_plan=t["sales_plan"].where("product_id <> 2"))
    jobs.daily_shipment_job(spark, without_2, path, S.PLAN_DAY, 3, product_id=2, run_time=RUN)
    left = jobs.read_plan_store(spark, path, "load_plan").collect()
    assert sorted(r["product_id"] for r in left) == [6, 6]
    with pytest.raises(ValueError):
        jobs.daily_shipment_job(spark, t, path, S.PLAN_DAY, 0)


def test_backfill_restart_does_not_duplicate(spark, data_dirs, scratch_dir):
    sale = read_table(spark, data_dirs["sf0.001"], "sale")
    path = os.path.join(scratch_dir, "sales_plan")
    computed = jobs.forecast_backfill_job(spark, sale, path, "2024-11-28", "2024-12-19", run_time=RUN)
    first = rows_of(jobs.read_plan_store(spark, path, "sales_plan"))
    jobs.forecast_backfill_job(spark, sale, path, "2024-11-28", "2024-12-19", run_time=RUN)
    assert rows_of(jobs.read_plan_store(spark, path, "sales_plan")) == first
    assert len(first) == computed.count()
    week = forecast.weekly_forecast(latest.valid_sale(sale), "2024-12-12")
    stored_week = jobs.read_plan_store(spark, path, "sales_plan").where(
        F.col("sale_plan_date").between(F.lit(dt.date(2024, 12, 12)), F.lit(dt.date(2024, 12, 18)))
    ).drop("planned_at")
    assert rows_of(stored_week) == rows_of(week)


def test_backfill_restart_goes_on_with_the_remaining_weeks(spark, data_dirs, scratch_dir, monkeypatch):
    sale = read_table(spark, data_dirs["sf0.001"], "sale")
    tables, computed = [], []
    whole = forecast.multi_week_forecast

    def stop_at_third_pass(valid, weeks):
        if len(computed) == 2:
            raise KeyboardInterrupt
        computed.append(weeks)
        return whole(valid, weeks)

    for name in ("clean", "stopped"):
        path = os.path.join(scratch_dir, name)
        run = lambda: jobs.forecast_backfill_job(spark, sale, path, "2024-11-28", "2024-12-19", RUN, weeks_per_pass=1)
        if name == "stopped":
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(forecast, "multi_week_forecast", stop_at_third_pass)
                run()
            later = []
            monkeypatch.setattr(forecast, "multi_week_forecast", lambda v, w: later.append(w) or whole(v, w))
        tables.append(rows_of(run()))
    assert tables[0] == tables[1] and len({row[0] for row in tables[0]}) == 4
    assert len(later) == 2 and not [week for week in later if week in computed]


def test_incremental_refresh_matches_full_run_for_changed_pairs(spark, data_dirs, scratch_dir):
    sale = read_table(spark, data_dirs["sf0.01"], "sale")
    last_run = dt.datetime(2024, 12, 25, 20, 0, tzinfo=dt.timezone.utc)
    changed = jobs.changed_pairs(sale, "2024-12-26", last_run)
    refreshed = jobs.incremental_forecast(sale, "2024-12-26", changed)
    full = forecast.weekly_forecast(latest.valid_sale(sale), "2024-12-26").join(
        changed, ["product_id", "branch_id"], "left_semi"
    )
    assert rows_of(refreshed) == rows_of(full)
    assert changed.count() > 0
    path = os.path.join(scratch_dir, "sales_plan")
    plan = read_table(spark, data_dirs["sf0.01"], "sales_plan")
    store.seed_store(spark, plan, path, schemas.SALES_PLAN, "sale_plan_date")
    jobs.incremental_forecast_job(spark, sale, path, "2024-12-26", last_run, run_time=RUN)
    stored = jobs.read_plan_store(spark, path, "sales_plan")
    week = F.col("sale_plan_date").between(F.lit(dt.date(2024, 12, 26)), F.lit(dt.date(2025, 1, 1)))
    untouched = plan.where(~week).count()
    assert stored.where(~week).count() == untouched
    kept_pairs = plan.where(week).join(changed, ["product_id", "branch_id"], "left_anti").count()
    assert stored.where(week).count() == kept_pairs + refreshed.count()


def test_compaction_keeps_latest_run(spark, data_dirs, scratch_dir):
    plan = read_table(spark, data_dirs["sf0.01"], "load_plan")
    path = os.path.join(scratch_dir, "load_plan")
    store.seed_store(spark, plan, path, schemas.LOAD_PLAN, "load_plan_date")
    compacted = jobs.compact_plan_store(spark, path, "load_plan")
    assert rows_of(compacted) == rows_of(latest.valid_load_plan(plan))
    assert compacted.count() == compacted.select("product_id", "branch_id", "load_plan_date").distinct().count()


def test_ingest_twice_equals_once(spark, data_dirs, scratch_dir):
    folder = data_dirs["odd"]
    feed, product, branch = (read_table(spark, folder, n) for n in ("sale", "product", "branch"))
    clean_path, bad_path = os.path.join(scratch_dir, "sale"), os.path.join(scratch_dir, "sale_quarantine")
    half = feed.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 1, 1)))
    ingest.ingest_sales_feed(spark, half, product, branch, clean_path, bad_path)
    ingest.ingest_sales_feed(spark, feed, product, branch, clean_path, bad_path)
    once = rows_of(store.read_store(spark, clean_path, schemas.SALE, "sale_date"))
    ingest.ingest_sales_feed(spark, feed, product, branch, clean_path, bad_path)
    again = rows_of(store.read_store(spark, clean_path, schemas.SALE, "sale_date"))
    assert again == once
    clean, bad = ingest.split_sales_feed(feed, product, branch)
    assert once == rows_of(clean)
    quarantined = spark.read.parquet(bad_path)
    assert quarantined.count() == bad.distinct().count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_stock_ingest_quarantines_negative_counts(spark, data_dirs, scratch_dir):
    folder = data_dirs["odd"]
    feed, product, branch = (read_table(spark, folder, n) for n in ("remain", "product", "branch"))
    clean_path, bad_path = os.path.join(scratch_dir, "remain"), os.path.join(scratch_dir, "remain_quarantine")
    ingest.ingest_stock_snapshots(spark, feed, product, branch, clean_path, bad_path)
    clean = store.read_store(spark, clean_path, schemas.REMAIN, "remain_date")
    assert clean.where("remain_count < 0 or remain_count is null").count() == 0
    assert spark.read.parquet(bad_path).where("reason like '%negative_count%'").count() > 0


def test_merge_update_twice_changes_nothing(spark, data_dirs, scratch_dir):
    sale = read_table(spark, data_dirs["sf0.01"], "sale")
    cutoff = F.lit(dt.datetime(2024, 12, 1))
    path = os.path.join(scratch_dir, "sale")
    ingest.merge_latest(spark, path, latest.valid_sale(sale.where(F.col("loaded_at") <= cutoff)), "sale")
    update = sale.where(F.col("loaded_at") > cutoff)
    ingest.merge_latest(spark, path, update, "sale")
    once = rows_of(store.read_store(spark, path, schemas.SALE, "sale_date"))
    ingest.merge_latest(spark, path, update, "sale")
    assert rows_of(store.read_store(spark, path, schemas.SALE, "sale_date")) == once
    assert once == rows_of(latest.valid_sale(sale))


def test_declared_schema_mismatch_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([(1, "x", 2)], "product_id int, name string, box_type_id int").write.parquet(
        os.path.join(folder, "product.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "product")


def test_first_run_with_no_rows_leaves_an_empty_table(spark, t, scratch_dir):
    path = os.path.join(scratch_dir, "sales_plan")
    jobs.weekly_forecast_job(spark, t["sale"].where("false"), path, S.PLAN_DAY, S.ANALYZE_DAY, run_time=RUN)
    assert jobs.read_plan_store(spark, path, "sales_plan").count() == 0
    jobs.weekly_forecast_job(spark, t["sale"], path, S.PLAN_DAY, S.ANALYZE_DAY, run_time=RUN)
    assert jobs.read_plan_store(spark, path, "sales_plan").count() == 28


def test_daily_stock_table_continues_from_stored_state(spark, data_dirs, scratch_dir):
    from shelfplan.operators import stock
    from shelfplan.plans import stock_job

    folder = data_dirs["odd"]
    remain, sale = read_table(spark, folder, "remain"), read_table(spark, folder, "sale")
    path = os.path.join(scratch_dir, "daily_stock")
    stock_job.daily_stock_job(spark, remain, sale, path, "2024-12-01", "2024-12-10")
    stock_job.daily_stock_job(spark, remain, sale, path, "2024-12-11", "2024-12-29")
    stock_job.daily_stock_job(spark, remain, sale, path, "2024-12-20", "2024-12-29")
    stored = store.read_store(spark, path, stock_job.DAILY_STOCK, "stock_date").drop("open_count")
    full = stock.daily_stock(latest.kept_snapshots(remain), latest.valid_sale(sale), "2024-12-01", "2024-12-29")
    assert rows_of(stored) == rows_of(full)


def test_shipment_from_stock_table_equals_full_history(spark, data_dirs, scratch_dir):
    from shelfplan.plans import stock_job

    folder = data_dirs["sf0.01"]
    t = {n: read_table(spark, folder, n) for n in ("sale", "remain", "sales_plan", "product", "box_type")}
    stock_path = os.path.join(scratch_dir, "daily_stock")
    stock_job.daily_stock_job(spark, t["remain"], t["sale"], stock_path, "2024-12-20", "2024-12-22")
    stock_job.daily_stock_job(spark, t["remain"], t["sale"], stock_path, "2024-12-23", "2024-12-25")
    with_table = jobs.daily_shipment_job(spark, t, os.path.join(scratch_dir, "a"), "2024-12-26", 3, run_time=RUN,
                                         stock_table=stock_path)
    without = jobs.daily_shipment_job(spark, t, os.path.join(scratch_dir, "b"), "2024-12-26", 3, run_time=RUN)
    assert rows_of(with_table) == rows_of(without)


def test_shipment_refuses_a_stock_table_without_the_day(spark, t, scratch_dir):
    from shelfplan.plans import stock_job

    stock_path = os.path.join(scratch_dir, "daily_stock")
    stock_job.daily_stock_job(spark, t["remain"], t["sale"], stock_path, "2020-02-01", "2020-02-03")
    with pytest.raises(ValueError):
        jobs.daily_shipment_job(spark, t, os.path.join(scratch_dir, "load"), S.PLAN_DAY, 3, stock_table=stock_path)
    stock_job.daily_stock_job(spark, t["remain"], t["sale"], stock_path, "2020-02-04", "2020-02-05")
    out = jobs.daily_shipment_job(spark, t, os.path.join(scratch_dir, "load"), S.PLAN_DAY, 3, stock_table=stock_path,
                                  run_time=RUN)
    assert {(r["product_id"], r["branch_id"]): r["load_plan_box_count"] for r in out.collect()} == {
        k: v[5] for k, v in S.SHIPMENT.items()}


def test_partitioned_writes_make_few_files_per_date(spark, data_dirs, scratch_dir):
    sale = read_table(spark, data_dirs["sf0.01"], "sale")
    path = os.path.join(scratch_dir, "sale")
    store.seed_store(spark, sale, path, schemas.SALE, "sale_date")
    dates = [d for d in os.listdir(path) if d.startswith("sale_date=")]
    files = sum(len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(path))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert files <= len(dates) + tasks
