-- intermittent_forecast: DuckDB reference over the stored tables, registered as views by name.
WITH RECURSIVE vs AS (
  SELECT product_id, branch_id, sale_date, sale_count FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST) AS rn FROM sale)
  WHERE rn = 1 AND sale_date < DATE '2024-12-26'),
active AS (SELECT DISTINCT product_id, branch_id FROM vs WHERE sale_date >= DATE '2024-11-21'),
demand AS MATERIALIZED (
  SELECT product_id, branch_id, sale_count AS x,
    row_number() OVER pair AS k, sale_date - lag(sale_date) OVER pair AS gap
  FROM vs SEMI JOIN active USING (product_id, branch_id) WHERE sale_count > 0
  WINDOW pair AS (PARTITION BY product_id, branch_id ORDER BY sale_date)),
steps AS (
  SELECT f.product_id, f.branch_id, CAST(1 AS BIGINT) AS k, CAST(f.x AS DOUBLE) AS size, CAST(s.gap AS DOUBLE) AS gap
  FROM demand f JOIN demand s ON s.product_id = f.product_id AND s.branch_id = f.branch_id AND s.k = 2 WHERE f.k = 1
  UNION ALL
  SELECT s.product_id, s.branch_id, d.k, 0.9 * s.size + 0.1 * d.x, 0.9 * s.gap + 0.1 * d.gap
  FROM steps s JOIN demand d ON d.product_id = s.product_id AND d.branch_id = s.branch_id AND d.k = s.k + 1)
SELECT product_id, branch_id, max(k) AS demand_days, arg_max(size, k) AS demand_size, arg_max(gap, k) AS demand_interval,
  arg_max(size, k) / arg_max(gap, k) AS daily_forecast
FROM steps GROUP BY 1, 2
