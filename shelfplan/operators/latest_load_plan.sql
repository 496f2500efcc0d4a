-- latest_load_plan: DuckDB reference over the stored tables, registered as views by name.
WITH vl AS (
  SELECT product_id, branch_id, load_plan_date, load_plan_box_count, planned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
      ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn
    FROM load_plan) WHERE rn = 1)
SELECT * FROM vl
