-- new_store_first_delivery: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, sale_count FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
stores AS (
  SELECT branch_id, min(sale_date) AS o FROM sale GROUP BY 1
  HAVING min(sale_date) >= (SELECT min(sale_date) FROM sale) + 35),
listed AS (
  SELECT DISTINCT s.branch_id, s.product_id, t.o, b.count_of_units AS c
  FROM sale s JOIN stores t ON s.branch_id = t.branch_id AND s.sale_date BETWEEN t.o AND t.o + 34
  JOIN product p ON p.product_id = s.product_id JOIN box_type b ON b.box_type_id = p.box_type_id
  WHERE b.count_of_units > 0),
days AS (
  SELECT DISTINCT product_id, o, o + i AS day FROM listed, (SELECT unnest([0, 1, 2]) AS i)),
forecast AS (
  SELECT d.product_id, d.o, d.day, coalesce(sum(v.sale_count) // nullif(count(v.sale_count), 0), 0) AS f
  FROM days d LEFT JOIN vs v ON v.product_id = d.product_id AND v.sale_date BETWEEN d.o - 35 AND d.o - 1
    AND isodow(v.sale_date) = isodow(d.day) AND v.sale_count <> 0
  GROUP BY 1, 2, 3),
demand AS (SELECT product_id, o, CAST(sum(f) AS BIGINT) AS units FROM forecast GROUP BY 1, 2)
SELECT l.branch_id, l.product_id, l.o - 1 AS load_plan_date, d.units AS demand_count,
  CAST(greatest(0, (d.units + l.c - 1) // l.c) AS INTEGER) AS load_plan_box_count
FROM listed l JOIN demand d ON d.product_id = l.product_id AND d.o = l.o
