-- branch_week_kpis: DuckDB reference over the stored tables, registered as views by name.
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
vl AS (
  SELECT product_id, branch_id, load_plan_date, load_plan_box_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
      ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn
    FROM load_plan) WHERE rn = 1),
cap AS (
  SELECT p.product_id, p.box_type_id, b.count_of_units
  FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id)
, weeks AS (SELECT CAST(unnest(generate_series(DATE '2024-12-05', DATE '2024-12-26', INTERVAL 7 DAY)) AS DATE) AS w),
pl AS (SELECT v.branch_id, w.w, sum(v.sale_plan_count) AS u FROM vp v JOIN weeks w ON v.sale_plan_date BETWEEN w.w AND w.w + 6 GROUP BY 1, 2),
so AS (SELECT v.branch_id, w.w, sum(v.sale_count) AS u FROM vs v JOIN weeks w ON v.sale_date BETWEEN w.w AND w.w + 6 GROUP BY 1, 2),
sh AS (SELECT l.branch_id, w.w, sum(CAST(l.load_plan_box_count AS BIGINT) * c.count_of_units) AS u
       FROM vl l JOIN weeks w ON l.load_plan_date BETWEEN w.w AND w.w + 6 LEFT JOIN cap c USING (product_id) GROUP BY 1, 2),
keys AS (SELECT branch_id, w FROM pl UNION SELECT branch_id, w FROM so UNION SELECT branch_id, w FROM sh)
SELECT k.branch_id, k.w AS plan_week_start, CAST(coalesce(pl.u, 0) AS BIGINT) AS planned_units,
  CAST(coalesce(so.u, 0) AS BIGINT) AS sold_units, CAST(coalesce(sh.u, 0) AS BIGINT) AS shipped_units
FROM keys k LEFT JOIN pl USING (branch_id, w) LEFT JOIN so USING (branch_id, w) LEFT JOIN sh USING (branch_id, w)
