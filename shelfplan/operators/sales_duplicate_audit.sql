-- sales_duplicate_audit: DuckDB reference over the stored tables, registered as views by name.
WITH d AS (SELECT product_id, branch_id, sale_date, count(*) AS n FROM (SELECT DISTINCT * FROM sale) GROUP BY 1, 2, 3),
c AS (SELECT product_id, branch_id, sale_date, count(*) AS n FROM (SELECT DISTINCT product_id, branch_id, sale_date, sale_count FROM sale) GROUP BY 1, 2, 3)
SELECT s.product_id, s.branch_id, s.sale_date, count(*) AS rows, any_value(d.n) AS distinct_rows,
  count(*) - any_value(d.n) AS exact_repeats, any_value(c.n) AS distinct_counts,
  min(s.loaded_at) AS first_loaded_at, max(s.loaded_at) AS last_loaded_at
FROM sale s JOIN d USING (product_id, branch_id, sale_date) JOIN c USING (product_id, branch_id, sale_date)
GROUP BY 1, 2, 3 HAVING count(*) > 1
