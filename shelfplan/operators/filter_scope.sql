-- filter_scope: DuckDB reference over the stored tables, registered as views by name.
WITH b AS (SELECT product_id, branch_id FROM sale GROUP BY 1, 2 ORDER BY count(*) DESC, product_id, branch_id LIMIT 1)
SELECT s.* FROM sale s JOIN b USING (product_id, branch_id)
