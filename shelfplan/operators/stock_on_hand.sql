-- stock_on_hand: DuckDB reference over the stored tables, registered as views by name.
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
kr AS (SELECT * FROM vr WHERE remain_count IS NOT NULL),
st_pairs AS (
  SELECT product_id, branch_id FROM vs WHERE sale_date <= DATE '2024-12-25'
  UNION SELECT product_id, branch_id FROM kr WHERE remain_date <= DATE '2024-12-25'),
st_snap AS (
  SELECT product_id, branch_id, max(remain_date) AS snapshot_date,
         arg_max(remain_count, remain_date) AS snap_count
  FROM kr WHERE remain_date <= DATE '2024-12-25' GROUP BY ALL),
st AS (
  SELECT q.product_id, q.branch_id, s.snapshot_date,
    CAST(CASE WHEN s.snapshot_date IS NULL THEN 0
         ELSE greatest(0, s.snap_count - coalesce((
           SELECT sum(v.sale_count) FROM vs v
           WHERE v.product_id = q.product_id AND v.branch_id = q.branch_id
             AND v.sale_date > s.snapshot_date AND v.sale_date <= DATE '2024-12-25'), 0)) END AS BIGINT) AS stock_count
  FROM st_pairs q LEFT JOIN st_snap s USING (product_id, branch_id))
SELECT product_id, branch_id, snapshot_date, stock_count,
  CASE WHEN snapshot_date IS NULL THEN 'none' WHEN snapshot_date = DATE '2024-12-25' THEN 'snapshot'
       ELSE 'rolled_forward' END AS stock_source
FROM st
