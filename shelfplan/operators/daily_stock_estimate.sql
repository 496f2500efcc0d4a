-- daily_stock_estimate: DuckDB reference over the stored tables, registered as views by name.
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
, days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-01', DATE '2024-12-29', INTERVAL 1 DAY)) AS DATE) AS x),
firsts AS (SELECT product_id, branch_id, min(d) AS first_day FROM (
  SELECT product_id, branch_id, sale_date AS d FROM vs UNION ALL SELECT product_id, branch_id, remain_date FROM kr) GROUP BY 1, 2),
grid AS (SELECT f.product_id, f.branch_id, d.x FROM firsts f JOIN days d ON f.first_day <= d.x),
snap AS (SELECT g.product_id, g.branch_id, g.x, max(k.remain_date) AS snapshot_date
  FROM grid g LEFT JOIN kr k ON k.product_id = g.product_id AND k.branch_id = g.branch_id AND k.remain_date <= g.x GROUP BY 1, 2, 3)
SELECT s.product_id, s.branch_id, s.x AS stock_date, s.snapshot_date,
  CAST(CASE WHEN s.snapshot_date IS NULL THEN 0 ELSE greatest(0, k.remain_count - coalesce((
    SELECT sum(v.sale_count) FROM vs v WHERE v.product_id = s.product_id AND v.branch_id = s.branch_id
      AND v.sale_date > s.snapshot_date AND v.sale_date <= s.x), 0)) END AS BIGINT) AS stock_count
FROM snap s LEFT JOIN kr k ON k.product_id = s.product_id AND k.branch_id = s.branch_id AND k.remain_date = s.snapshot_date
