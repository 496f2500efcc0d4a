-- forecast_backfill: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
, weeks AS (SELECT CAST(unnest(generate_series(DATE '2024-07-04', DATE '2024-12-26', INTERVAL 7 DAY)) AS DATE) AS f),
pairs AS (SELECT DISTINCT w.f, v.product_id, v.branch_id FROM weeks w JOIN vs v ON v.sale_date >= w.f - 35 AND v.sale_date < w.f),
means AS (SELECT w.f, v.product_id, v.branch_id, isodow(v.sale_date) AS dw, sum(v.sale_count) // count(*) AS m
  FROM weeks w JOIN vs v ON v.sale_date >= w.f - 35 AND v.sale_date < w.f
  WHERE v.sale_count IS NOT NULL AND v.sale_count <> 0 GROUP BY 1, 2, 3, 4),
pd AS (SELECT p.f, p.product_id, p.branch_id, CAST(p.f + CAST(i AS INTEGER) AS DATE) AS day FROM pairs p, range(7) t(i))
SELECT pd.f AS plan_week_start, pd.product_id, pd.branch_id, pd.day AS sale_plan_date, CAST(isodow(pd.day) AS INTEGER) AS dw,
  CAST(coalesce(m.m, 0) AS INTEGER) AS sale_plan_count
FROM pd LEFT JOIN means m ON m.f = pd.f AND m.product_id = pd.product_id AND m.branch_id = pd.branch_id AND m.dw = isodow(pd.day)
