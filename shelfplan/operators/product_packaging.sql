-- product_packaging: DuckDB reference over the stored tables, registered as views by name.
SELECT p.product_id, p.name, p.box_type_id, b.count_of_units
FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id
