"""Approximate and learned queries against exact answers computed by DuckDB."""

import math

import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from shelfplan import runners
from shelfplan.operators import forecast, latest
from shelfplan.sources.tables import read_table

VALID_SALE = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
  ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn FROM sale) WHERE rn = 1
"""


@pytest.fixture(scope="module")
def folder(data_dirs):
    return data_dirs["sf0.01"]


def test_active_series_within_five_percent(spark, folder):
    exact = dict(duck_connection(folder).execute(
        f"SELECT sale_date, count(DISTINCT (product_id, branch_id)) FROM ({VALID_SALE}) WHERE sale_count > 0 GROUP BY 1"
    ).fetchall())
    got = {r["sale_date"]: r["active_series"] for r in runners.approx_active_series(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_rank_within_one_percent(spark, folder):
    groups = duck_connection(folder).execute(
        f"SELECT product_id, CAST(isodow(sale_date) AS INTEGER), list(sale_count ORDER BY sale_count) FROM ({VALID_SALE}) "
        "WHERE sale_count IS NOT NULL AND sale_count <> 0 GROUP BY 1, 2"
    ).fetchall()
    values = {(p, d): v for p, d, v in groups}
    rows = runners.approx_sales_quantiles(spark, folder).collect()
    assert {(r["product_id"], r["dw"]) for r in rows} == set(values)
    for r in rows:
        vals = values[(r["product_id"], r["dw"])]
        n = len(vals)
        assert r["n"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks), (r, q)


def test_top_products_share_bounds(spark, folder):
    totals = dict(duck_connection(folder).execute(
        f"SELECT product_id, sum(sale_count) FROM ({VALID_SALE}) GROUP BY 1"
    ).fetchall())
    total = sum(v for v in totals.values() if v is not None)
    got = {r["product_id"]: r["units_estimate"] for r in runners.approx_top_products(spark, folder).collect()}
    for p, u in totals.items():
        if u is not None and u >= 0.005 * total:
            assert p in got
    for p, est in got.items():
        assert totals[p] >= 0.0025 * total
        assert abs(est - totals[p]) <= 0.0005 * total


def test_learned_forecast_beats_weekday_mean(spark, folder):
    sale = read_table(spark, folder, "sale")
    valid = latest.valid_sale(sale)
    predicted = runners.learned_demand_forecast(spark, folder)
    baseline = forecast.weekly_forecast(valid, "2024-12-19")
    actual = valid.select("product_id", "branch_id", F.col("sale_date").alias("sale_plan_date"),
                          F.coalesce(F.col("sale_count"), F.lit(0)).alias("actual"))
    keys = ["product_id", "branch_id", "sale_plan_date"]
    joined = predicted.join(baseline, keys, "inner").join(actual, keys, "left").fillna(0, ["actual"])
    assert joined.count() == predicted.count() == baseline.count()
    assert predicted.where("predicted_count < 0").count() == 0
    errors = joined.agg(
        F.sum(F.abs(F.col("predicted_count") - F.col("actual"))).alias("model"),
        F.sum(F.abs(F.col("sale_plan_count") - F.col("actual"))).alias("base"),
    ).first()
    assert errors["model"] <= 1.05 * errors["base"]
