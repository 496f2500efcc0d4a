-- new_series_detection: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
SELECT product_id, branch_id, min(sale_date) AS first_sale_date,
  CAST(DATE '2024-12-26' - min(sale_date) AS INTEGER) AS history_days, count(*) AS rows
FROM vs WHERE sale_date < DATE '2024-12-26' GROUP BY 1, 2 HAVING min(sale_date) >= DATE '2024-11-21'
