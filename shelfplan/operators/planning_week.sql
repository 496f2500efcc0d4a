-- planning_week: DuckDB reference over the stored tables, registered as views by name.
SELECT q.product_id, q.branch_id, CAST(d.day AS DATE) AS sale_plan_date, CAST(isodow(d.day) AS INTEGER) AS dw
FROM (SELECT DISTINCT product_id, branch_id FROM sale) q,
     (SELECT unnest(generate_series(DATE '2024-12-26', DATE '2025-01-01', INTERVAL 1 DAY)) AS day) d
