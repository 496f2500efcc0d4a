-- table_dump: DuckDB reference over the stored tables, registered as views by name.
SELECT product_id, name, box_type_id FROM product
