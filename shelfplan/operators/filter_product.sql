-- filter_product: DuckDB reference over the stored tables, registered as views by name.
SELECT * FROM sale WHERE product_id = (SELECT product_id FROM sale GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 1)
