"""Streams that stop in the middle of a batch and start again. All rows are made up for the test."""

import datetime as dt

import pytest

from shelfplan import schemas
from shelfplan.operators import stock
from shelfplan.sources import store
from shelfplan.streaming import feeds

MONDAY = dt.date(2024, 1, 1)


def at(day, hour=1):
    return dt.datetime(2024, 1, day, hour)


# Per batch: product, store, date, weekday, count, load time.
FIRST = [(1, 1, MONDAY, 1, 4, at(2)), (1, 1, MONDAY, 1, 4, at(2)), (1, 2, MONDAY, 1, 9, at(2))]
SECOND = [(1, 1, MONDAY, 1, 6, at(3)), (1, 1, dt.date(2024, 1, 8), 1, 3, at(9)), (1, 2, MONDAY, 1, 0, at(3)),
          (1, 1, MONDAY, 1, 5, at(2, 5))]


@pytest.fixture()
def feed(spark, scratch_dir):
    def add(rows):
        spark.createDataFrame(rows, schemas.SALE).repartition(2).write.mode("append").parquet(f"{scratch_dir}/feed")

    return add


def stopped_then_run_again(monkeypatch, module, name, run):
    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped for the test"):
        patch.setattr(module, name, stop)
        run()
    run()
    run()


def test_weekday_statistics_follow_corrections_and_survive_a_stop(spark, scratch_dir, feed, monkeypatch):
    def run():
        feeds.weekday_stats_stream(spark, f"{scratch_dir}/feed", f"{scratch_dir}/stats", f"{scratch_dir}/checkpoint")

    def result():
        return sorted(map(tuple, feeds.weekday_stats_result(spark, f"{scratch_dir}/stats").collect()))

    feed(FIRST)
    run()
    assert result() == [(1, 1, 1, 1, 4, 4, 4, 4), (1, 2, 1, 1, 9, 9, 9, 9)]
    feed(SECOND)
    # The batch's rows are logged, its results are not.
    stopped_then_run_again(monkeypatch, feeds, "sales_summary", run)
    assert result() == [(1, 1, 1, 2, 9, 4, 3, 6)]  # store 2 was corrected to no sales


def test_sales_ingest_makes_no_copy_of_a_batch(spark, scratch_dir, feed, monkeypatch):
    monkeypatch.setattr(store, "stage", None)
    feed(FIRST)
    feeds.sales_ingest_stream(spark, f"{scratch_dir}/feed", f"{scratch_dir}/sale", f"{scratch_dir}/checkpoint")
    assert store.read_store(spark, f"{scratch_dir}/sale", schemas.SALE, "sale_date").count() == 2


def test_sales_ingest_survives_a_stop(spark, scratch_dir, feed, monkeypatch):
    def run():
        feeds.sales_ingest_stream(spark, f"{scratch_dir}/feed", f"{scratch_dir}/sale", f"{scratch_dir}/checkpoint")

    feed(FIRST)
    run()
    feed(SECOND)
    stopped_then_run_again(monkeypatch, store, "_overwrite", run)
    rows = store.read_store(spark, f"{scratch_dir}/sale", schemas.SALE, "sale_date").collect()
    assert sorted((r["branch_id"], r["sale_date"].day, r["sale_count"]) for r in rows) == [(1, 1, 6), (1, 8, 3), (2, 1, 0)]


def test_stock_estimate_survives_a_stop(spark, scratch_dir, feed, monkeypatch):
    def counted(rows):
        spark.createDataFrame(rows, schemas.REMAIN).write.mode("append").parquet(f"{scratch_dir}/counts")

    def run():
        feeds.stock_estimate_stream(spark, f"{scratch_dir}/counts", f"{scratch_dir}/feed", f"{scratch_dir}/stock",
                                    f"{scratch_dir}/checkpoint", dt.date(2024, 1, 8))

    def result():
        return sorted(map(tuple, feeds.stock_estimate_result(spark, f"{scratch_dir}/stock").collect()))

    before = dt.date(2023, 12, 31)
    feed(FIRST)
    counted([(1, 1, before, 20, at(1)), (1, 2, before, 30, at(1))])
    run()
    assert result() == [(1, 1, before, 16), (1, 2, before, 21)]
    feed(SECOND)
    counted([(1, 2, dt.date(2024, 1, 5), 8, at(6))])
    stopped_then_run_again(monkeypatch, feeds, "stock_on_hand", run)
    assert result() == [(1, 1, before, 11), (1, 2, dt.date(2024, 1, 5), 8)]


def test_stock_estimate_picks_sales_only_from_the_last_snapshot_on(spark, scratch_dir, feed, monkeypatch):
    picked = []

    def stock_on_hand(kept, sale, day):
        picked.extend((r["branch_id"], r["sale_date"].day) for r in sale.collect())
        return stock.stock_on_hand(kept, sale, day)

    before, friday = dt.date(2023, 12, 31), dt.date(2024, 1, 5)
    feed([*FIRST, (1, 1, dt.date(2024, 1, 8), 1, 3, at(9))])
    # Store 2's count of Friday was withdrawn, so its last snapshot is the one before.
    counts = [(1, 1, friday, 20, at(6)), (1, 2, before, 30, at(1)), (1, 2, friday, 8, at(6)), (1, 2, friday, None, at(7))]
    spark.createDataFrame(counts, schemas.REMAIN).write.parquet(f"{scratch_dir}/counts")
    monkeypatch.setattr(feeds, "stock_on_hand", stock_on_hand)
    feeds.stock_estimate_stream(spark, f"{scratch_dir}/counts", f"{scratch_dir}/feed", f"{scratch_dir}/stock",
                                f"{scratch_dir}/checkpoint", dt.date(2024, 1, 8))
    assert sorted(picked) == [(1, 8), (2, 1)]
    result = feeds.stock_estimate_result(spark, f"{scratch_dir}/stock").collect()
    assert sorted(map(tuple, result)) == [(1, 1, friday, 17), (1, 2, before, 21)]


def test_daily_units_survive_a_stop_while_days_are_written(spark, scratch_dir, feed, monkeypatch):
    def run():
        feeds.daily_units_stream(spark, f"{scratch_dir}/feed", f"{scratch_dir}/accepted", f"{scratch_dir}/units", f"{scratch_dir}/checkpoint")

    def result():
        return sorted(map(tuple, feeds.daily_units_result(spark, f"{scratch_dir}/units").collect()))

    feed(FIRST)
    run()
    assert not store.store_exists(spark, f"{scratch_dir}/units")  # Monday may still change
    feed(SECOND)
    stopped_then_run_again(monkeypatch, store, "_overwrite", run)
    assert result() == [(1, MONDAY, 6, 2)]
    feeds.close_remaining_days(spark, f"{scratch_dir}/accepted", f"{scratch_dir}/units", f"{scratch_dir}/checkpoint")
    assert result() == [(1, MONDAY, 6, 2), (1, dt.date(2024, 1, 8), 3, 1)]
