-- ingest_sales_feed: DuckDB reference over the stored tables, registered as views by name.
WITH good AS (
  SELECT s.* FROM sale s
  WHERE s.product_id IN (SELECT product_id FROM product) AND s.branch_id IN (SELECT branch_id FROM branch)
    AND s.sale_count IS NOT NULL)
SELECT product_id, branch_id, sale_date, CAST(isodow(sale_date) AS INTEGER) AS dw, sale_count, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date ORDER BY loaded_at DESC, sale_count DESC) AS rn
  FROM good) WHERE rn = 1
