-- preview_rows: DuckDB reference over the stored tables, registered as views by name.
SELECT * FROM sale ORDER BY product_id NULLS FIRST, branch_id NULLS FIRST, sale_date NULLS FIRST,
  dw NULLS FIRST, sale_count NULLS FIRST, loaded_at NULLS FIRST LIMIT 8
