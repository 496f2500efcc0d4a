-- forecast_accuracy: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
vp AS (
  SELECT product_id, branch_id, sale_plan_date, dw, sale_plan_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_plan_date
      ORDER BY planned_at DESC, sale_plan_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sales_plan) WHERE rn = 1)
SELECT p.product_id, p.branch_id,
  CAST(p.sale_plan_date - CAST((isodow(p.sale_plan_date) + 3) % 7 AS INTEGER) AS DATE) AS plan_week_start,
  count(*) AS plan_days, CAST(sum(p.sale_plan_count) AS BIGINT) AS planned_units,
  CAST(sum(coalesce(s.sale_count, 0)) AS BIGINT) AS actual_units,
  CAST(sum(abs(p.sale_plan_count - coalesce(s.sale_count, 0))) AS BIGINT) AS abs_error,
  CAST(sum(p.sale_plan_count) - sum(coalesce(s.sale_count, 0)) AS BIGINT) AS bias
FROM vp p LEFT JOIN vs s ON s.product_id = p.product_id AND s.branch_id = p.branch_id AND s.sale_date = p.sale_plan_date
WHERE p.sale_plan_date <= DATE '2024-12-29'
GROUP BY 1, 2, 3
