-- weekday_sales_stats: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at,
  CAST(sum(sale_count) OVER g // count(sale_count) OVER g AS INTEGER) AS avg_dw_count,
  min(sale_count) OVER g AS min_dw_count, max(sale_count) OVER g AS max_dw_count
FROM vs WHERE sale_count IS NOT NULL AND sale_count <> 0
WINDOW g AS (PARTITION BY product_id, branch_id, dw)
ORDER BY sale_date DESC, product_id, branch_id, dw
