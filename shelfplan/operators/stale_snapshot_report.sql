-- stale_snapshot_report: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
vr AS (
  SELECT product_id, branch_id, remain_date, remain_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date
      ORDER BY loaded_at DESC, remain_count DESC NULLS LAST) AS rn
    FROM remain) WHERE rn = 1),
kr AS (SELECT * FROM vr WHERE remain_count IS NOT NULL)
, u AS (SELECT product_id, branch_id, sum(sale_count) AS units_28d FROM vs
  WHERE sale_date BETWEEN DATE '2024-11-28' AND DATE '2024-12-25' GROUP BY 1, 2 HAVING sum(sale_count) > 0),
l AS (SELECT product_id, branch_id, max(remain_date) AS last_snapshot_date FROM kr WHERE remain_date <= DATE '2024-12-25' GROUP BY 1, 2)
SELECT u.product_id, u.branch_id, l.last_snapshot_date, CAST(DATE '2024-12-25' - l.last_snapshot_date AS INTEGER) AS age_days,
  CAST(u.units_28d AS BIGINT) AS units_28d
FROM u LEFT JOIN l USING (product_id, branch_id)
WHERE l.last_snapshot_date IS NULL OR l.last_snapshot_date < DATE '2024-12-11'
