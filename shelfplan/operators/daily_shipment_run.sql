-- daily_shipment_run: DuckDB reference over the stored tables, registered as views by name.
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
vp AS (
  SELECT product_id, branch_id, sale_plan_date, dw, sale_plan_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_plan_date
      ORDER BY planned_at DESC, sale_plan_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sales_plan) WHERE rn = 1),
cap AS (
  SELECT p.product_id, p.box_type_id, b.count_of_units
  FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id),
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
  FROM st_pairs q LEFT JOIN st_snap s USING (product_id, branch_id)),
dem AS (
  SELECT product_id, branch_id, CAST(sum(sale_plan_count) AS BIGINT) AS demand_count
  FROM vp WHERE sale_plan_date BETWEEN DATE '2024-12-26' AND DATE '2024-12-28' GROUP BY 1, 2)
SELECT d.product_id, d.branch_id, DATE '2024-12-25' AS load_plan_date,
  CAST(CASE WHEN d.demand_count - coalesce(s.stock_count, 0) < 0 THEN 0
       WHEN c.count_of_units IS NULL THEN NULL
       ELSE (d.demand_count - coalesce(s.stock_count, 0)) // c.count_of_units
          + CASE WHEN (d.demand_count - coalesce(s.stock_count, 0)) % c.count_of_units > 0 THEN 1 ELSE 0 END
  END AS INTEGER) AS load_plan_box_count,
  d.demand_count, CAST(coalesce(s.stock_count, 0) AS BIGINT) AS stock_count,
  CAST(d.demand_count - coalesce(s.stock_count, 0) AS BIGINT) AS need_count
FROM dem d JOIN cap c USING (product_id) LEFT JOIN st s USING (product_id, branch_id)
