-- implied_receipts: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
vr AS (
  SELECT product_id, branch_id, remain_date, remain_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date
      ORDER BY loaded_at DESC, remain_count DESC NULLS LAST) AS rn
    FROM remain) WHERE rn = 1),
kr AS (SELECT * FROM vr WHERE remain_count IS NOT NULL)
, c AS (SELECT product_id, branch_id, remain_date AS to_date, remain_count AS to_count,
  lag(remain_date) OVER w AS from_date, lag(remain_count) OVER w AS from_count
  FROM kr WINDOW w AS (PARTITION BY product_id, branch_id ORDER BY remain_date))
SELECT c.product_id, c.branch_id, c.from_date, c.to_date, c.from_count, c.to_count,
  CAST(coalesce(sum(v.sale_count), 0) AS BIGINT) AS sold,
  CAST(c.to_count - c.from_count + coalesce(sum(v.sale_count), 0) AS BIGINT) AS implied_receipt
FROM c LEFT JOIN vs v ON v.product_id = c.product_id AND v.branch_id = c.branch_id AND v.sale_date > c.from_date AND v.sale_date <= c.to_date
WHERE c.from_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
