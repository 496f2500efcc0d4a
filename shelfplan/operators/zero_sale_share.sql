-- zero_sale_share: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
SELECT product_id, branch_id, count(*) AS days, count(*) FILTER (WHERE sale_count = 0) AS zero_days,
  CAST(count(*) FILTER (WHERE sale_count = 0) AS DOUBLE) / count(*) AS zero_share
FROM vs WHERE sale_count IS NOT NULL GROUP BY 1, 2
