-- weekday_sales_pivot: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
SELECT product_id, branch_id,
  CAST(coalesce(sum(sale_count) FILTER (WHERE isodow(sale_date) = 1), 0) AS BIGINT) AS mon,
  CAST(coalesce(sum(sale_count) FILTER (WHERE isodow(sale_date) = 2), 0) AS BIGINT) AS tue,
  CAST(coalesce(sum(sale_count) FILTER (WHERE isodow(sale_date) = 3), 0) AS BIGINT) AS wed,
  CAST(coalesce(sum(sale_count) FILTER (WHERE isodow(sale_date) = 4), 0) AS BIGINT) AS thu,
  CAST(coalesce(sum(sale_count) FILTER (WHERE isodow(sale_date) = 5), 0) AS BIGINT) AS fri,
  CAST(coalesce(sum(sale_count) FILTER (WHERE isodow(sale_date) = 6), 0) AS BIGINT) AS sat,
  CAST(coalesce(sum(sale_count) FILTER (WHERE isodow(sale_date) = 7), 0) AS BIGINT) AS sun
FROM vs GROUP BY 1, 2
