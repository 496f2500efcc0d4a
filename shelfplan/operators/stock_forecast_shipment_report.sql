-- stock_forecast_shipment_report: DuckDB reference over the stored tables, registered as views by name.
WITH vr AS (
  SELECT product_id, branch_id, remain_date, remain_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date
      ORDER BY loaded_at DESC, remain_count DESC NULLS LAST) AS rn
    FROM remain) WHERE rn = 1),
vp AS (
  SELECT product_id, branch_id, sale_plan_date, dw, sale_plan_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_plan_date
      ORDER BY planned_at DESC, sale_plan_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sales_plan) WHERE rn = 1),
vl AS (
  SELECT product_id, branch_id, load_plan_date, load_plan_box_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
      ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn
    FROM load_plan) WHERE rn = 1),
cap AS (
  SELECT p.product_id, p.box_type_id, b.count_of_units
  FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id),
busy AS (SELECT product_id FROM sale GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT DISTINCT * FROM (
  SELECT 'closing_stock' AS comment, b.name AS branch, p.name AS product, r.remain_date AS date,
         CAST(r.remain_count AS BIGINT) AS count, CAST(NULL AS INTEGER) AS box_count
  FROM vr r JOIN product p USING (product_id) JOIN branch b USING (branch_id)
  WHERE r.product_id = (SELECT product_id FROM busy)
  UNION ALL
  SELECT 'predicted_sale', b.name, p.name, v.sale_plan_date, CAST(v.sale_plan_count AS BIGINT), CAST(NULL AS INTEGER)
  FROM vp v JOIN product p USING (product_id) JOIN branch b USING (branch_id)
  WHERE v.product_id = (SELECT product_id FROM busy) AND v.sale_plan_date BETWEEN DATE '2024-12-26' AND DATE '2024-12-28'
  UNION ALL
  SELECT 'planned_load', b.name, p.name, l.load_plan_date, CAST(l.load_plan_box_count AS BIGINT) * c.count_of_units,
         l.load_plan_box_count
  FROM vl l JOIN cap c USING (product_id) JOIN product p USING (product_id) JOIN branch b USING (branch_id)
  WHERE l.product_id = (SELECT product_id FROM busy))
ORDER BY branch NULLS FIRST, comment
