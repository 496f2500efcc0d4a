-- shipment_units: DuckDB reference over the stored tables, registered as views by name.
WITH vl AS (
  SELECT product_id, branch_id, load_plan_date, load_plan_box_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
      ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn
    FROM load_plan) WHERE rn = 1),
cap AS (
  SELECT p.product_id, p.box_type_id, b.count_of_units
  FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id)
SELECT l.product_id, l.branch_id, l.load_plan_date, br.name AS branch, p.name AS product,
  l.load_plan_box_count, c.count_of_units,
  CAST(l.load_plan_box_count AS BIGINT) * c.count_of_units AS units
FROM vl l JOIN cap c USING (product_id) JOIN product p USING (product_id) JOIN branch br USING (branch_id)
