-- sales_summary: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
SELECT product_id, branch_id, CAST(isodow(sale_date) AS INTEGER) AS dw,
  count(*) AS sale_days, CAST(sum(sale_count) AS BIGINT) AS total_count,
  CAST(sum(sale_count) // count(*) AS INTEGER) AS avg_dw_count,
  min(sale_count) AS min_dw_count, max(sale_count) AS max_dw_count
FROM vs WHERE sale_count IS NOT NULL AND sale_count <> 0
  AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-29'
GROUP BY 1, 2, 3
