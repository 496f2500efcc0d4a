-- ingest_stock_snapshots: DuckDB reference over the stored tables, registered as views by name.
WITH good AS (
  SELECT r.* FROM remain r
  WHERE r.product_id IN (SELECT product_id FROM product) AND r.branch_id IN (SELECT branch_id FROM branch)
    AND r.remain_count IS NOT NULL AND r.remain_count >= 0)
SELECT product_id, branch_id, remain_date, remain_count, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date ORDER BY loaded_at DESC, remain_count DESC) AS rn
  FROM good) WHERE rn = 1
