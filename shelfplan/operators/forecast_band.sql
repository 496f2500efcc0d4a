-- forecast_band: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
win AS (SELECT * FROM vs WHERE sale_date >= DATE '2024-11-21' AND sale_date < DATE '2024-12-26'),
pairs AS (SELECT DISTINCT product_id, branch_id FROM win),
means AS (
  SELECT product_id, branch_id, isodow(sale_date) AS dw, sum(sale_count) // count(*) AS m
  FROM win WHERE sale_count IS NOT NULL AND sale_count <> 0 GROUP BY 1, 2, 3),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-26', DATE '2024-12-26' + 6, INTERVAL 1 DAY)) AS DATE) AS day)
, band AS (
  SELECT product_id, branch_id, isodow(sale_date) AS dw, min(sale_count) AS lo, max(sale_count) AS hi
  FROM win WHERE sale_count IS NOT NULL AND sale_count <> 0 GROUP BY 1, 2, 3)
SELECT q.product_id, q.branch_id, d.day AS sale_plan_date, CAST(isodow(d.day) AS INTEGER) AS dw,
  CAST(coalesce(b.lo, 0) AS INTEGER) AS low, CAST(coalesce(m.m, 0) AS INTEGER) AS mid, CAST(coalesce(b.hi, 0) AS INTEGER) AS high
FROM pairs q CROSS JOIN days d
LEFT JOIN means m ON m.product_id = q.product_id AND m.branch_id = q.branch_id AND m.dw = isodow(d.day)
LEFT JOIN band b ON b.product_id = q.product_id AND b.branch_id = q.branch_id AND b.dw = isodow(d.day)
