-- demand_class: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1)
, g AS (SELECT product_id, branch_id, count(*) AS demand_days, 364.0 / count(*) AS adi,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE power(stddev_pop(sale_count) / avg(sale_count), 2) END AS cv2
  FROM vs WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-29' AND sale_count > 0 GROUP BY 1, 2)
SELECT *, CASE WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi >= 1.32 AND cv2 < 0.49 THEN 'intermittent'
  WHEN adi < 1.32 THEN 'erratic' ELSE 'lumpy' END AS demand_class FROM g
