"""Large tables are worked on in many tasks, however well their rows compress; the sales are made up for the test."""

import datetime as dt

import pytest

from shelfplan import runners, schemas
from shelfplan.operators import audits, forecast, past_weeks, safety
from shelfplan.operators.latest import valid_sale
from shelfplan.sources import store, tables

WEEK = dt.date(2024, 8, 1)


@pytest.fixture()
def sale(spark, scratch_dir, monkeypatch):
    """Sales of 20 pairs over 60 days, in a file that counts as 30 tasks' worth."""
    loaded = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    days = [WEEK + dt.timedelta(days=i - 40) for i in range(60)]
    rows = [(pair % 5, pair // 5, day, day.isoweekday(), 3, loaded) for pair in range(20) for day in days]
    spark.createDataFrame(rows + rows[:7], schemas.SALE).coalesce(1).write.parquet(f"{scratch_dir}/sale.parquet")
    table = tables.read_table(spark, scratch_dir, "sale")
    monkeypatch.setattr(tables, "TASK_BYTES", tables.stored_bytes(table) / 30)
    return table


STEPS = {
    "duplicate audit": audits.sales_duplicate_audit,
    "safety stock": lambda sale: safety.safety_stock(valid_sale(sale), [WEEK]),
    "backtest": lambda sale: past_weeks.past_weeks(valid_sale(sale), [WEEK], 5),
    "backfill": lambda sale: forecast.multi_week_forecast(valid_sale(sale), [WEEK]),
}


@pytest.mark.parametrize("step", STEPS)
def test_tasks_grow_with_the_table(sale, step):
    result = STEPS[step](sale)
    assert result.rdd.getNumPartitions() >= 30
    assert result.count() > 0


def test_replay_moves_sales_once(spark, sale, scratch_dir):
    """The join with box capacities keeps the tasks that picked the valid rows."""
    spark.createDataFrame([(p, f"p{p}", 1) for p in range(5)], schemas.PRODUCT).write.parquet(f"{scratch_dir}/product.parquet")
    spark.createDataFrame([(1, 6)], schemas.BOX_TYPE).write.parquet(f"{scratch_dir}/box_type.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large catalogue
    try:
        result = runners.replenishment_replay(spark, scratch_dir)
        assert result.rdd.getNumPartitions() >= 30
        assert result.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_large_overwrites_are_written_in_many_tasks(spark, sale, monkeypatch):
    monkeypatch.setattr(store, "TASK_ROWS", 40, raising=False)
    assert store._clustered_by_date(spark, sale, "sale_date").rdd.getNumPartitions() >= 25
