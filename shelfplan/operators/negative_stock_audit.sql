-- negative_stock_audit: DuckDB reference over the stored tables, registered as views by name.
WITH vr AS (
  SELECT product_id, branch_id, remain_date, remain_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date
      ORDER BY loaded_at DESC, remain_count DESC NULLS LAST) AS rn
    FROM remain) WHERE rn = 1)
SELECT * FROM vr WHERE remain_count < 0
