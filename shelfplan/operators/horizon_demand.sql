-- horizon_demand: DuckDB reference over the stored tables, registered as views by name.
WITH vp AS (
  SELECT product_id, branch_id, sale_plan_date, dw, sale_plan_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_plan_date
      ORDER BY planned_at DESC, sale_plan_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sales_plan) WHERE rn = 1)
SELECT product_id, branch_id, CAST(sum(sale_plan_count) AS BIGINT) AS demand_count, count(*) AS plan_days
FROM vp WHERE sale_plan_date BETWEEN DATE '2024-12-26' AND DATE '2024-12-28' GROUP BY 1, 2
