-- duplicate_names: DuckDB reference over the stored tables, registered as views by name.
WITH n AS (
  SELECT 'product' AS table_name, name, lower(regexp_replace(trim(name), '\s+', ' ', 'g')) AS normalized FROM product
  UNION ALL
  SELECT 'branch', name, lower(regexp_replace(trim(name), '\s+', ' ', 'g')) FROM branch)
SELECT table_name, normalized, count(*) AS ids, count(DISTINCT name) AS spellings
FROM n WHERE normalized IS NOT NULL AND normalized <> '' GROUP BY 1, 2 HAVING count(*) >= 2
