-- sales_rollup: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
SELECT CASE WHEN grouping(product_id) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'product' ELSE 'product_month' END AS level,
  product_id, month, CAST(sum(sale_count) AS BIGINT) AS units
FROM (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sale_count FROM vs)
GROUP BY ROLLUP (product_id, month)
