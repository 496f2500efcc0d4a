-- sell_through: DuckDB reference over the stored tables, registered as views by name.
WITH vl AS (
  SELECT product_id, branch_id, load_plan_date, load_plan_box_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
      ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn
    FROM load_plan) WHERE rn = 1),
vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
cap AS (
  SELECT p.product_id, p.box_type_id, b.count_of_units
  FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id)
, sh AS (
  SELECT l.product_id, l.branch_id, sum(CAST(l.load_plan_box_count AS BIGINT) * c.count_of_units) AS shipped_units
  FROM vl l JOIN cap c USING (product_id)
  WHERE c.count_of_units IS NOT NULL AND l.load_plan_date BETWEEN DATE '2024-12-16' AND DATE '2024-12-29' GROUP BY 1, 2),
so AS (SELECT product_id, branch_id, sum(sale_count) AS sold_units FROM vs
  WHERE sale_date BETWEEN DATE '2024-12-16' AND DATE '2024-12-29' GROUP BY 1, 2)
SELECT sh.product_id, sh.branch_id, CAST(sh.shipped_units AS BIGINT) AS shipped_units,
  CAST(coalesce(so.sold_units, 0) AS BIGINT) AS sold_units,
  CAST(coalesce(so.sold_units, 0) AS DOUBLE) / sh.shipped_units AS sell_through
FROM sh LEFT JOIN so USING (product_id, branch_id) WHERE sh.shipped_units > 0
