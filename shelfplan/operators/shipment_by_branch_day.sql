-- shipment_by_branch_day: DuckDB reference over the stored tables, registered as views by name.
WITH vl AS (
  SELECT product_id, branch_id, load_plan_date, load_plan_box_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
      ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn
    FROM load_plan) WHERE rn = 1),
cap AS (
  SELECT p.product_id, p.box_type_id, b.count_of_units
  FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id)
SELECT l.branch_id, l.load_plan_date, CAST(sum(l.load_plan_box_count) AS BIGINT) AS boxes,
  CAST(coalesce(sum(CAST(l.load_plan_box_count AS BIGINT) * c.count_of_units), 0) AS BIGINT) AS units,
  count(DISTINCT l.product_id) FILTER (WHERE l.load_plan_box_count > 0) AS products
FROM vl l LEFT JOIN cap c USING (product_id) GROUP BY 1, 2
