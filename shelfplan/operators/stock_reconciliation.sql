-- stock_reconciliation: DuckDB reference over the stored tables, registered as views by name.
WITH vs AS (
  SELECT product_id, branch_id, sale_date, dw, sale_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, sale_date
      ORDER BY loaded_at DESC, sale_count DESC NULLS LAST, dw DESC NULLS LAST) AS rn
    FROM sale) WHERE rn = 1),
kr AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date
    ORDER BY loaded_at DESC, remain_count DESC NULLS LAST) AS rn FROM remain) WHERE rn = 1 AND remain_count IS NOT NULL),
vl AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, load_plan_date
    ORDER BY planned_at DESC, load_plan_box_count DESC NULLS LAST) AS rn FROM load_plan) WHERE rn = 1),
cap AS (SELECT p.product_id, b.count_of_units FROM product p JOIN box_type b ON b.box_type_id = p.box_type_id),
spans AS (SELECT product_id, branch_id, min(remain_date) AS f, arg_min(remain_count, remain_date) AS fc,
    max(remain_date) AS t, arg_max(remain_count, remain_date) AS tc
  FROM kr WHERE remain_date BETWEEN DATE '2024-12-16' AND DATE '2024-12-29' GROUP BY 1, 2 HAVING count(*) >= 2),
pp AS (SELECT s.product_id, s.branch_id,
    coalesce((SELECT sum(CAST(l.load_plan_box_count AS BIGINT) * c.count_of_units) FROM vl l JOIN cap c USING (product_id)
      WHERE c.count_of_units IS NOT NULL AND l.product_id = s.product_id AND l.branch_id = s.branch_id
        AND l.load_plan_date + 1 > s.f AND l.load_plan_date + 1 <= s.t AND l.load_plan_date + 1 <= DATE '2024-12-29'), 0) AS ship,
    s.tc - s.fc + coalesce((SELECT sum(v.sale_count) FROM vs v WHERE v.product_id = s.product_id AND v.branch_id = s.branch_id
        AND v.sale_date > s.f AND v.sale_date <= s.t), 0) AS implied
  FROM spans s)
SELECT branch_id, count(*) AS pairs, CAST(sum(ship) AS BIGINT) AS shipped_units, CAST(sum(implied) AS BIGINT) AS implied_receipts,
  CAST(sum(ship) - sum(implied) AS BIGINT) AS loss_units,
  CASE WHEN sum(ship) = 0 THEN NULL ELSE (sum(ship) - sum(implied)) / sum(ship) END AS loss_share
FROM pp GROUP BY 1
