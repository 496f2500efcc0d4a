-- demand_shift_alerts: DuckDB reference over the stored tables, registered as views by name.
WITH RECURSIVE vs AS MATERIALIZED (
  SELECT product_id, branch_id, sale_date, CAST(sale_count AS DOUBLE) AS x,
    row_number() OVER (PARTITION BY product_id, branch_id ORDER BY sale_date) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST) AS rn FROM sale)
  WHERE rn = 1 AND sale_count IS NOT NULL),
base AS MATERIALIZED (
  SELECT product_id, branch_id, k, avg(x) OVER w AS m, greatest(1, stddev_pop(x) OVER w) AS s FROM vs
  WINDOW w AS (PARTITION BY product_id, branch_id ORDER BY k ROWS 27 PRECEDING)),
walk AS (
  SELECT product_id, branch_id, CAST(28 AS BIGINT) AS k, CAST(28 AS BIGINT) AS b, CAST(0 AS DOUBLE) AS up, CAST(0 AS DOUBLE) AS down
  FROM vs WHERE k = 28
  UNION ALL
  SELECT product_id, branch_id, CASE WHEN greatest(up, down) > 15 THEN k + 28 ELSE k END,
    CASE WHEN greatest(up, down) > 15 THEN k + 28 ELSE b END,
    CASE WHEN greatest(up, down) > 15 THEN 0 ELSE up END, CASE WHEN greatest(up, down) > 15 THEN 0 ELSE down END
  FROM (
    SELECT w.product_id, w.branch_id, v.k, w.b,
      CASE WHEN greatest(w.up, w.down) > 15 THEN 0 ELSE greatest(0, w.up + (v.x - m) / s - 0.5) END AS up,
      CASE WHEN greatest(w.up, w.down) > 15 THEN 0 ELSE greatest(0, w.down + (m - v.x) / s - 0.5) END AS down
    FROM walk w JOIN vs v ON v.product_id = w.product_id AND v.branch_id = w.branch_id AND v.k = w.k + 1
    JOIN base ON base.product_id = w.product_id AND base.branch_id = w.branch_id AND base.k = w.b)),
sums AS (
  SELECT w.product_id, w.branch_id, v.sale_date, base.m,
    w.up + (v.x - m) / s - 0.5 AS up, w.down + (m - v.x) / s - 0.5 AS down
  FROM walk w JOIN vs v ON v.product_id = w.product_id AND v.branch_id = w.branch_id AND v.k = w.k + 1
  JOIN base ON base.product_id = w.product_id AND base.branch_id = w.branch_id AND base.k = w.b)
SELECT product_id, branch_id, sale_date AS alert_date, CASE WHEN up > 15 THEN 'up' ELSE 'down' END AS direction, m AS baseline_mean
FROM sums WHERE greatest(up, down) > 15
