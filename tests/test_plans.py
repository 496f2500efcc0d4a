"""Physical plans stay inside the JVM, without cross products, and prune the scans."""

import inspect

import pytest

from shelfplan import runners

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

RUNNERS = {
    name: fn for name, fn in inspect.getmembers(runners, inspect.isfunction)
    if fn.__module__ == runners.__name__ and not name.startswith("_")
}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_plan_is_jvm_only_without_cross_product(spark, data_dirs, name):
    plan = executed_plan(RUNNERS[name](spark, data_dirs["sf0.001"]))
    for node in BANNED:
        assert node not in plan, f"{name} plans {node}"


def test_weekday_filters_reach_the_scan(spark, data_dirs):
    from shelfplan.operators import latest, stats
    from shelfplan.sources.tables import read_table

    sale = read_table(spark, data_dirs["sf0.001"], "sale")
    df = stats.weekday_sales_stats(latest.valid_sale(sale), product_id=6, branch_id=3)
    plan = executed_plan(df)
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(branch_id), EqualTo(product_id,6), EqualTo(branch_id,3)" in plan


def test_forecast_job_reads_only_needed_columns(spark, data_dirs, monkeypatch):
    from shelfplan.plans import jobs
    from shelfplan.sources.tables import read_table

    monkeypatch.setattr(jobs.store, "replace_rows", lambda spark, path, rows, *rest, **scope: rows)
    sale = read_table(spark, data_dirs["sf0.001"], "sale")
    plan = executed_plan(jobs.weekly_forecast_job(spark, sale, "not written", "2024-12-26"))
    assert "ReadSchema: struct<product_id:bigint,branch_id:bigint,sale_date:date,sale_count:int,loaded_at:timestamp>" in plan
    assert "GreaterThanOrEqual(sale_date,2024-11-21)" in plan
    assert plan.count("Exchange") == 1  # deduplication and weekday totals share one shuffle
