-- replenishment_replay: DuckDB reference over the stored tables, registered as views by name.
WITH RECURSIVE vs AS (
  SELECT product_id, branch_id, sale_date, sale_count FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
pairs AS (
  SELECT DISTINCT s.product_id, s.branch_id, b.count_of_units AS c
  FROM sale s JOIN product p ON p.product_id = s.product_id JOIN box_type b ON b.box_type_id = p.box_type_id
  WHERE b.count_of_units > 0),
thursdays AS (SELECT CAST(unnest(generate_series(DATE '2023-02-09', DATE '2024-12-26', INTERVAL 7 DAY)) AS DATE) AS f),
means AS (
  SELECT product_id, branch_id, f, isodow(sale_date) AS dw, sum(sale_count) // count(*) AS m
  FROM vs JOIN thursdays ON sale_date BETWEEN f - 35 AND f - 1
  WHERE sale_count <> 0 GROUP BY 1, 2, 3, 4),
dates AS (SELECT f, f + CAST(i AS INTEGER) AS d FROM thursdays, range(7) r(i) WHERE f + CAST(i AS INTEGER) <= DATE '2024-12-29'),
demand AS (
  SELECT m.product_id, m.branch_id, d.d, sum(m.m) AS units
  FROM dates d, range(3) r(i), means m
  WHERE m.f = d.f AND m.dw = isodow(d.d + CAST(i AS INTEGER)) GROUP BY 1, 2, 3),
days AS MATERIALIZED (
  SELECT p.product_id, p.branch_id, p.c, d.d, CAST(coalesce(n.units, 0) AS BIGINT) AS demand, CAST(coalesce(v.sale_count, 0) AS BIGINT) AS actual
  FROM pairs p CROSS JOIN dates d
  LEFT JOIN demand n ON n.product_id = p.product_id AND n.branch_id = p.branch_id AND n.d = d.d
  LEFT JOIN vs v ON v.product_id = p.product_id AND v.branch_id = p.branch_id AND v.sale_date = d.d),
replay AS (
  SELECT product_id, branch_id, DATE '2023-02-08' AS d, CAST(0 AS BIGINT) AS boxes, CAST(0 AS BIGINT) AS actual,
    CAST(0 AS BIGINT) AS lost, CAST(0 AS BIGINT) AS stock
  FROM pairs
  UNION ALL
  SELECT product_id, branch_id, d, boxes, actual, greatest(0, actual - stock - boxes * c), greatest(0, stock + boxes * c - actual)
  FROM (
    SELECT t.product_id, t.branch_id, t.d, t.c, t.actual, r.stock,
      CASE WHEN t.demand > r.stock THEN (t.demand - r.stock + t.c - 1) // t.c ELSE 0 END AS boxes
    FROM replay r JOIN days t ON t.product_id = r.product_id AND t.branch_id = r.branch_id AND t.d = r.d + 1))
SELECT product_id, branch_id, CAST(sum(boxes) AS BIGINT) AS shipped_boxes, CAST(sum(actual) AS BIGINT) AS actual_units,
  CAST(sum(lost) AS BIGINT) AS lost_units, count(*) FILTER (lost > 0) AS short_days, CAST(sum(stock) AS BIGINT) AS stock_days
FROM replay GROUP BY 1, 2
