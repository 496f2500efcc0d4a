-- self_tuning_forecast_run: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, sale_count FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST) AS rn FROM sale) WHERE rn = 1),
pairs AS (SELECT DISTINCT product_id, branch_id FROM vs WHERE sale_date BETWEEN DATE '2024-11-21' AND DATE '2024-12-25'),
weeks AS (SELECT DATE '2024-12-26' - CAST(7 * k AS INTEGER) AS g FROM range(9) r(k)),
stats AS (
  SELECT product_id, branch_id, g, isodow(sale_date) AS dw, sum(sale_count) // count(*) AS mean, sum(sale_count) // 5 AS every_day,
    min(sale_count) AS low, max(sale_count) AS high
  FROM vs JOIN weeks ON sale_date BETWEEN g - 35 AND g - 1 WHERE sale_count <> 0 GROUP BY 1, 2, 3, 4),
days AS (
  SELECT p.product_id, p.branch_id, w.g, w.g + CAST(i AS INTEGER) AS d, unnest(['mean', 'every_day', 'low', 'high']) AS method,
    unnest([1, 2, 3, 4]) AS turn,
    unnest([coalesce(s.mean, 0), coalesce(s.every_day, 0), coalesce(s.low, 0), coalesce(s.high, 0)]) AS f
  FROM pairs p CROSS JOIN weeks w CROSS JOIN range(7) r(i)
  LEFT JOIN stats s ON s.product_id = p.product_id AND s.branch_id = p.branch_id AND s.g = w.g AND s.dw = isodow(w.g + CAST(i AS INTEGER))),
best AS (
  SELECT product_id, branch_id, method FROM (
    SELECT d.product_id, d.branch_id, method, row_number() OVER (PARTITION BY d.product_id, d.branch_id
      ORDER BY sum(abs(f - coalesce(v.sale_count, 0))), any_value(turn)) AS rn
    FROM days d LEFT JOIN vs v ON v.product_id = d.product_id AND v.branch_id = d.branch_id AND v.sale_date = d.d
    WHERE g < DATE '2024-12-26' GROUP BY 1, 2, 3) WHERE rn = 1)
SELECT d.product_id, d.branch_id, d.d AS sale_plan_date, d.method, CAST(d.f AS INTEGER) AS sale_plan_count
FROM days d SEMI JOIN best b ON b.product_id = d.product_id AND b.branch_id = d.branch_id AND b.method = d.method
WHERE g = DATE '2024-12-26'
