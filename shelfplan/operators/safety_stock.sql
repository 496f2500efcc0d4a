-- safety_stock: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, sale_count FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST) AS rn FROM sale) WHERE rn = 1),
thursdays AS (SELECT CAST(unnest(generate_series(DATE '2024-07-04', DATE '2024-12-19', INTERVAL 7 DAY)) AS DATE) AS f),
pairs AS (SELECT DISTINCT product_id, branch_id, f FROM vs JOIN thursdays ON sale_date BETWEEN f - 35 AND f - 1),
means AS (
  SELECT product_id, branch_id, f, isodow(sale_date) AS dw, sum(sale_count) // count(*) AS m
  FROM vs JOIN thursdays ON sale_date BETWEEN f - 35 AND f - 1 WHERE sale_count <> 0 GROUP BY 1, 2, 3, 4),
errors AS (
  SELECT p.product_id, p.branch_id, p.f, i, coalesce(v.sale_count, 0) - coalesce(m.m, 0) AS e
  FROM pairs p CROSS JOIN range(7) r(i)
  LEFT JOIN vs v ON v.product_id = p.product_id AND v.branch_id = p.branch_id AND v.sale_date = p.f + CAST(i AS INTEGER)
  LEFT JOIN means m ON m.product_id = p.product_id AND m.branch_id = p.branch_id AND m.f = p.f AND m.dw = isodow(p.f + CAST(i AS INTEGER))),
misses AS (
  SELECT product_id, branch_id, i, sum(e) OVER (PARTITION BY product_id, branch_id, f ORDER BY i ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS miss
  FROM errors),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY product_id, branch_id) AS n,
    count(*) OVER (PARTITION BY product_id, branch_id ORDER BY miss) AS covered FROM misses WHERE i <= 4)
SELECT product_id, branch_id, any_value(n) AS windows,
  CAST(greatest(0, min(miss) FILTER (100 * covered >= 95 * n)) AS BIGINT) AS safety_stock
FROM ranked GROUP BY 1, 2
