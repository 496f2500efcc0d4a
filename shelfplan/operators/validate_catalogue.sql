-- validate_catalogue: DuckDB reference over the stored tables, registered as views by name.
SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, product_id AS id, 'missing_box_type' AS rule FROM product WHERE box_type_id IS NULL
  UNION ALL SELECT 'product', product_id, 'unknown_box_type' FROM product WHERE box_type_id IS NOT NULL AND box_type_id NOT IN (SELECT box_type_id FROM box_type)
  UNION ALL SELECT 'box_type', box_type_id, 'unknown_capacity' FROM box_type WHERE count_of_units IS NULL
  UNION ALL SELECT 'box_type', box_type_id, 'bad_capacity' FROM box_type WHERE count_of_units <= 0
  UNION ALL SELECT 'product', product_id, 'missing_name' FROM product WHERE name IS NULL OR trim(name) = ''
  UNION ALL SELECT 'branch', branch_id, 'missing_name' FROM branch WHERE name IS NULL OR trim(name) = ''
  UNION ALL SELECT 'product', product_id, 'repeated_id' FROM product GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'box_type', box_type_id, 'repeated_id' FROM box_type GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'branch', branch_id, 'repeated_id' FROM branch GROUP BY 2 HAVING count(*) > 1)
