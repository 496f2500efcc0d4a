-- named_sales: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
SELECT v.product_id, v.branch_id, v.sale_date, v.dw, v.sale_count, p.name AS product, b.name AS branch
FROM vs v JOIN product p USING (product_id) JOIN branch b USING (branch_id)
