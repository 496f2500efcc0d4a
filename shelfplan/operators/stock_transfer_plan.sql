-- stock_transfer_plan: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
    ORDER BY loaded_at DESC, sale_count DESC NULLS LAST) AS rn FROM sale) WHERE rn = 1),
snaps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date
    ORDER BY loaded_at DESC, remain_count DESC NULLS LAST) AS rn FROM remain)
  WHERE rn = 1 AND remain_count IS NOT NULL AND remain_date <= DATE '2024-12-25'),
latest AS (
  SELECT product_id, branch_id, max(remain_date) AS d, arg_max(remain_count, remain_date) AS c FROM snaps GROUP BY 1, 2),
stock AS (
  SELECT l.product_id, l.branch_id, greatest(0, any_value(l.c) - coalesce(sum(v.sale_count), 0)) AS stock
  FROM latest l LEFT JOIN vs v ON v.product_id = l.product_id AND v.branch_id = l.branch_id
    AND v.sale_date > l.d AND v.sale_date <= DATE '2024-12-25' GROUP BY 1, 2),
demand AS (
  SELECT product_id, branch_id, greatest(0, sum(sale_plan_count)) AS demand FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_plan_date
      ORDER BY planned_at DESC, sale_plan_count DESC NULLS LAST) AS rn FROM sales_plan)
  WHERE rn = 1 AND sale_plan_date BETWEEN DATE '2024-12-26' AND DATE '2024-12-28' GROUP BY 1, 2),
balance AS (
  SELECT d.product_id, d.branch_id, coalesce(s.stock, 0) - d.demand AS b
  FROM demand d LEFT JOIN stock s ON s.product_id = d.product_id AND s.branch_id = d.branch_id),
lines AS (
  SELECT product_id, branch_id, b > 0 AS gives, abs(b) AS units,
    sum(abs(b)) OVER (PARTITION BY product_id, b > 0 ORDER BY abs(b) DESC, branch_id ROWS UNBOUNDED PRECEDING) AS till
  FROM balance WHERE b <> 0)
SELECT g.product_id, g.branch_id AS from_branch_id, n.branch_id AS to_branch_id,
  CAST(least(g.till, n.till) - greatest(g.till - g.units, n.till - n.units) AS BIGINT) AS units
FROM lines g JOIN lines n ON n.product_id = g.product_id AND g.gives AND NOT n.gives
  AND g.till > n.till - n.units AND n.till > g.till - g.units
