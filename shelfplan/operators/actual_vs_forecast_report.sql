-- actual_vs_forecast_report: DuckDB reference over the stored tables, registered as views by name.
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
busy AS (SELECT product_id FROM sale GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT DISTINCT * FROM (
  SELECT 'actual_sale' AS comment, v.dw, v.sale_date, b.name AS branch, p.name AS product, v.sale_count
  FROM vs v JOIN product p USING (product_id) JOIN branch b USING (branch_id)
  WHERE v.product_id = (SELECT product_id FROM busy)
  UNION ALL
  SELECT 'predicted_sale', v.dw, v.sale_plan_date, b.name, p.name, v.sale_plan_count
  FROM vp v JOIN product p USING (product_id) JOIN branch b USING (branch_id)
  WHERE v.product_id = (SELECT product_id FROM busy))
ORDER BY branch NULLS FIRST, dw NULLS FIRST, sale_date NULLS FIRST
