-- shipment_fill_rate: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
kr AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date
    ORDER BY loaded_at DESC, remain_count DESC NULLS LAST) AS rn FROM remain) WHERE rn = 1 AND remain_count IS NOT NULL),
vp AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_plan_date
    ORDER BY planned_at DESC, sale_plan_count DESC NULLS LAST) AS rn FROM sales_plan) WHERE rn = 1),
vl AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
    ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn FROM load_plan) WHERE rn = 1),
cap AS (SELECT p.product_id, b.count_of_units FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id),
x AS (
  SELECT l.product_id, l.branch_id, l.load_plan_date, l.load_plan_box_count AS stored_boxes,
    (SELECT sum(v.sale_plan_count) FROM vp v WHERE v.product_id = l.product_id AND v.branch_id = l.branch_id
       AND v.sale_plan_date BETWEEN l.load_plan_date + 1 AND l.load_plan_date + 3) AS demand,
    (SELECT max(k.remain_date) FROM kr k WHERE k.product_id = l.product_id AND k.branch_id = l.branch_id
       AND k.remain_date <= l.load_plan_date) AS snap_day,
    c.count_of_units AS c
  FROM vl l LEFT JOIN cap c USING (product_id)),
y AS (
  SELECT x.*, CASE WHEN x.snap_day IS NULL THEN 0 ELSE greatest(0,
      (SELECT k.remain_count FROM kr k WHERE k.product_id = x.product_id AND k.branch_id = x.branch_id AND k.remain_date = x.snap_day)
      - coalesce((SELECT sum(v.sale_count) FROM vs v WHERE v.product_id = x.product_id AND v.branch_id = x.branch_id
          AND v.sale_date > x.snap_day AND v.sale_date <= x.load_plan_date), 0)) END AS stock
  FROM x),
z AS (
  SELECT branch_id, load_plan_date, demand, least(demand, stock + CAST(stored_boxes AS BIGINT) * c) AS covered
  FROM y WHERE demand IS NOT NULL AND c IS NOT NULL)
SELECT branch_id, load_plan_date, CAST(sum(demand) AS BIGINT) AS demand_units, CAST(sum(covered) AS BIGINT) AS covered_units,
  CAST(sum(demand) - sum(covered) AS BIGINT) AS short_units,
  CASE WHEN sum(demand) = 0 THEN NULL ELSE sum(covered) / sum(demand) END AS fill_rate
FROM z GROUP BY 1, 2
