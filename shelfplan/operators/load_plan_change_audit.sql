-- load_plan_change_audit: DuckDB reference over the stored tables, registered as views by name.
WITH r AS (SELECT product_id, branch_id, load_plan_date, planned_at, max(load_plan_box_count) AS v FROM load_plan GROUP BY ALL)
SELECT product_id, branch_id, load_plan_date, count(*) AS runs, min(planned_at) AS first_planned_at,
  max(planned_at) AS last_planned_at, CAST(arg_min(v, planned_at) AS INTEGER) AS first_boxes,
  CAST(arg_max(v, planned_at) AS INTEGER) AS last_boxes,
  CAST(arg_max(v, planned_at) - arg_min(v, planned_at) AS INTEGER) AS delta
FROM r GROUP BY 1, 2, 3 HAVING count(*) >= 2
