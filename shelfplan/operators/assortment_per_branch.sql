-- assortment_per_branch: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
SELECT branch_id, CAST(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS DATE) AS week_start,
  count(DISTINCT product_id) FILTER (WHERE sale_count > 0) AS products_sold, count(DISTINCT product_id) AS products_listed
FROM vs GROUP BY 1, 2
