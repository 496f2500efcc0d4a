-- incremental_forecast_refresh: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
changed AS (SELECT DISTINCT product_id, branch_id FROM sale
  WHERE sale_date >= DATE '2024-11-21' AND sale_date < DATE '2024-12-26' AND loaded_at > TIMESTAMPTZ '2024-12-25 20:00:00+00'),
win AS (SELECT * FROM vs WHERE sale_date >= DATE '2024-11-21' AND sale_date < DATE '2024-12-26'),
means AS (SELECT product_id, branch_id, isodow(sale_date) AS dw, sum(sale_count) // count(*) AS m
  FROM win WHERE sale_count IS NOT NULL AND sale_count <> 0 GROUP BY 1, 2, 3),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-26', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT q.product_id, q.branch_id, d.day AS sale_plan_date, CAST(isodow(d.day) AS INTEGER) AS dw,
  CAST(coalesce(m.m, 0) AS INTEGER) AS sale_plan_count
FROM changed q CROSS JOIN days d
LEFT JOIN means m ON m.product_id = q.product_id AND m.branch_id = q.branch_id AND m.dw = isodow(d.day)
WHERE (q.product_id, q.branch_id) IN (SELECT (product_id, branch_id) FROM win)
