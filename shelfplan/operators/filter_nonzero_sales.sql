-- filter_nonzero_sales: DuckDB reference over the stored tables, registered as views by name.
SELECT * FROM sale WHERE sale_count IS NOT NULL AND sale_count <> 0
