-- orphan_reference_audit: DuckDB reference over the stored tables, registered as views by name.
SELECT 'sale' AS table_name, 'product_id' AS column_name, product_id AS id, count(*) AS rows FROM sale WHERE product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'sale', 'branch_id', branch_id, count(*) FROM sale WHERE branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'remain' AS table_name, 'product_id' AS column_name, product_id AS id, count(*) AS rows FROM remain WHERE product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'remain', 'branch_id', branch_id, count(*) FROM remain WHERE branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'sales_plan' AS table_name, 'product_id' AS column_name, product_id AS id, count(*) AS rows FROM sales_plan WHERE product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'sales_plan', 'branch_id', branch_id, count(*) FROM sales_plan WHERE branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'load_plan' AS table_name, 'product_id' AS column_name, product_id AS id, count(*) AS rows FROM load_plan WHERE product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'load_plan', 'branch_id', branch_id, count(*) FROM load_plan WHERE branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL) GROUP BY 3
