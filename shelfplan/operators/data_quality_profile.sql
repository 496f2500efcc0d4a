-- data_quality_profile: DuckDB reference over the stored tables, registered as views by name.
SELECT 'box_type' AS table_name, 'box_type_id' AS column_name, count(*) AS rows, count(*) - count(box_type_id) AS null_count, count(DISTINCT box_type_id) AS distinct_count FROM box_type
UNION ALL
SELECT 'box_type' AS table_name, 'count_of_units' AS column_name, count(*) AS rows, count(*) - count(count_of_units) AS null_count, count(DISTINCT count_of_units) AS distinct_count FROM box_type
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM product
UNION ALL
SELECT 'product' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM product
UNION ALL
SELECT 'product' AS table_name, 'box_type_id' AS column_name, count(*) AS rows, count(*) - count(box_type_id) AS null_count, count(DISTINCT box_type_id) AS distinct_count FROM product
UNION ALL
SELECT 'branch' AS table_name, 'branch_id' AS column_name, count(*) AS rows, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM branch
UNION ALL
SELECT 'branch' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM branch
UNION ALL
SELECT 'sale' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM sale
UNION ALL
SELECT 'sale' AS table_name, 'branch_id' AS column_name, count(*) AS rows, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM sale
UNION ALL
SELECT 'sale' AS table_name, 'sale_date' AS column_name, count(*) AS rows, count(*) - count(sale_date) AS null_count, count(DISTINCT sale_date) AS distinct_count FROM sale
UNION ALL
SELECT 'sale' AS table_name, 'dw' AS column_name, count(*) AS rows, count(*) - count(dw) AS null_count, count(DISTINCT dw) AS distinct_count FROM sale
UNION ALL
SELECT 'sale' AS table_name, 'sale_count' AS column_name, count(*) AS rows, count(*) - count(sale_count) AS null_count, count(DISTINCT sale_count) AS distinct_count FROM sale
UNION ALL
SELECT 'sale' AS table_name, 'loaded_at' AS column_name, count(*) AS rows, count(*) - count(loaded_at) AS null_count, count(DISTINCT loaded_at) AS distinct_count FROM sale
UNION ALL
SELECT 'remain' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM remain
UNION ALL
SELECT 'remain' AS table_name, 'branch_id' AS column_name, count(*) AS rows, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM remain
UNION ALL
SELECT 'remain' AS table_name, 'remain_date' AS column_name, count(*) AS rows, count(*) - count(remain_date) AS null_count, count(DISTINCT remain_date) AS distinct_count FROM remain
UNION ALL
SELECT 'remain' AS table_name, 'remain_count' AS column_name, count(*) AS rows, count(*) - count(remain_count) AS null_count, count(DISTINCT remain_count) AS distinct_count FROM remain
UNION ALL
SELECT 'remain' AS table_name, 'loaded_at' AS column_name, count(*) AS rows, count(*) - count(loaded_at) AS null_count, count(DISTINCT loaded_at) AS distinct_count FROM remain
UNION ALL
SELECT 'sales_plan' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM sales_plan
UNION ALL
SELECT 'sales_plan' AS table_name, 'branch_id' AS column_name, count(*) AS rows, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM sales_plan
UNION ALL
SELECT 'sales_plan' AS table_name, 'sale_plan_date' AS column_name, count(*) AS rows, count(*) - count(sale_plan_date) AS null_count, count(DISTINCT sale_plan_date) AS distinct_count FROM sales_plan
UNION ALL
SELECT 'sales_plan' AS table_name, 'dw' AS column_name, count(*) AS rows, count(*) - count(dw) AS null_count, count(DISTINCT dw) AS distinct_count FROM sales_plan
UNION ALL
SELECT 'sales_plan' AS table_name, 'sale_plan_count' AS column_name, count(*) AS rows, count(*) - count(sale_plan_count) AS null_count, count(DISTINCT sale_plan_count) AS distinct_count FROM sales_plan
UNION ALL
SELECT 'sales_plan' AS table_name, 'planned_at' AS column_name, count(*) AS rows, count(*) - count(planned_at) AS null_count, count(DISTINCT planned_at) AS distinct_count FROM sales_plan
UNION ALL
SELECT 'load_plan' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM load_plan
UNION ALL
SELECT 'load_plan' AS table_name, 'branch_id' AS column_name, count(*) AS rows, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM load_plan
UNION ALL
SELECT 'load_plan' AS table_name, 'load_plan_date' AS column_name, count(*) AS rows, count(*) - count(load_plan_date) AS null_count, count(DISTINCT load_plan_date) AS distinct_count FROM load_plan
UNION ALL
SELECT 'load_plan' AS table_name, 'load_plan_box_count' AS column_name, count(*) AS rows, count(*) - count(load_plan_box_count) AS null_count, count(DISTINCT load_plan_box_count) AS distinct_count FROM load_plan
UNION ALL
SELECT 'load_plan' AS table_name, 'planned_at' AS column_name, count(*) AS rows, count(*) - count(planned_at) AS null_count, count(DISTINCT planned_at) AS distinct_count FROM load_plan
