-- filter_date_range: DuckDB reference over the stored tables, registered as views by name.
SELECT * FROM sales_plan WHERE sale_plan_date BETWEEN DATE '2024-12-26' AND DATE '2024-12-28'
