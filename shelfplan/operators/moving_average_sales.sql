-- moving_average_sales: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
, days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-01', DATE '2024-12-29', INTERVAL 1 DAY)) AS DATE) AS x)
SELECT v.product_id, v.branch_id, d.x AS sale_date,
  coalesce(sum(v.sale_count) FILTER (WHERE v.sale_date > d.x - 7), 0) / 7.0 AS avg_7d,
  coalesce(sum(v.sale_count), 0) / 28.0 AS avg_28d
FROM days d JOIN vs v ON v.sale_date BETWEEN d.x - 27 AND d.x
GROUP BY 1, 2, 3
