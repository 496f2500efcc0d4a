-- box_type_demand_week: DuckDB reference over the stored tables, registered as views by name.
WITH vp AS (
  SELECT product_id, branch_id, sale_plan_date, dw, sale_plan_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_plan_date
      ORDER BY planned_at DESC, sale_plan_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sales_plan) WHERE rn = 1),
cap AS (
  SELECT p.product_id, p.box_type_id, b.count_of_units
  FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id)
, pw AS (
  SELECT CAST(v.sale_plan_date - CAST((isodow(v.sale_plan_date) + 3) % 7 AS INTEGER) AS DATE) AS plan_week_start,
         c.box_type_id, v.product_id, v.branch_id, sum(v.sale_plan_count) AS u, any_value(c.count_of_units) AS c
  FROM vp v JOIN cap c USING (product_id) WHERE c.count_of_units > 0 GROUP BY 1, 2, 3, 4)
SELECT plan_week_start, box_type_id, count(*) AS pairs, CAST(sum(u) AS BIGINT) AS units,
  CAST(sum(u // c + CASE WHEN u % c > 0 THEN 1 ELSE 0 END) AS BIGINT) AS boxes
FROM pw GROUP BY 1, 2
