-- scarce_supply_allocation: DuckDB reference over the stored tables, registered as views by name.
WITH valid AS (
  SELECT product_id, branch_id, load_plan_date, load_plan_box_count AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
      ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn
    FROM load_plan) WHERE rn = 1),
supply AS (
  SELECT product_id, sum(r) // (SELECT count(DISTINCT load_plan_date) FROM load_plan) AS s
  FROM valid WHERE r > 0 GROUP BY 1),
shares AS (
  SELECT v.*, s, sum(r) OVER day AS t FROM valid v JOIN supply USING (product_id) WHERE r > 0
  WINDOW day AS (PARTITION BY product_id, load_plan_date)),
cuts AS (
  SELECT *, r * s // t AS low, row_number() OVER (PARTITION BY product_id, load_plan_date
    ORDER BY r * s % t DESC, branch_id) AS turn FROM shares)
SELECT product_id, branch_id, load_plan_date, r AS requested_boxes,
  CAST(CASE WHEN s >= t THEN r
    WHEN turn <= s - sum(low) OVER (PARTITION BY product_id, load_plan_date) THEN low + 1
    ELSE low END AS INTEGER) AS allocated_boxes
FROM cuts
