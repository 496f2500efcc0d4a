-- plan_coverage_gaps: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
vp AS (
  SELECT product_id, branch_id, sale_plan_date, dw, sale_plan_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_plan_date
      ORDER BY planned_at DESC, sale_plan_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sales_plan) WHERE rn = 1),
cap AS (
  SELECT p.product_id, p.box_type_id, b.count_of_units
  FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id)
SELECT DISTINCT product_id, branch_id, 'unplanned' AS gap FROM vs
WHERE sale_date >= DATE '2024-11-21' AND sale_date < DATE '2024-12-26' AND sale_count IS NOT NULL AND sale_count <> 0
  AND (product_id, branch_id) NOT IN (SELECT (product_id, branch_id) FROM vp WHERE sale_plan_date BETWEEN DATE '2024-12-26' AND DATE '2025-01-01')
UNION
SELECT DISTINCT product_id, branch_id, 'unshippable' FROM vp
WHERE sale_plan_date BETWEEN DATE '2024-12-26' AND DATE '2025-01-01'
  AND product_id NOT IN (SELECT product_id FROM cap WHERE count_of_units IS NOT NULL)
