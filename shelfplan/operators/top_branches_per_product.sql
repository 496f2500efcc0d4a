-- top_branches_per_product: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
, u AS (SELECT product_id, branch_id, sum(sale_count) AS units FROM vs
  WHERE sale_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-29' GROUP BY 1, 2 HAVING sum(sale_count) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY units DESC, branch_id) AS rank FROM u)
SELECT product_id, CAST(rank AS INTEGER) AS rank, branch_id, CAST(units AS BIGINT) AS units FROM r WHERE rank <= 5
