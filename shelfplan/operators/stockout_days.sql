-- stockout_days: DuckDB reference over the stored tables, registered as views by name.
WITH vr AS (
  SELECT product_id, branch_id, remain_date, remain_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, branch_id, remain_date
      ORDER BY loaded_at DESC, remain_count DESC NULLS LAST) AS rn
    FROM remain) WHERE rn = 1),
kr AS (SELECT * FROM vr WHERE remain_count IS NOT NULL)
SELECT product_id, branch_id, count(*) AS snapshots, count(*) FILTER (WHERE remain_count <= 0) AS stockout_snapshots,
  CAST(count(*) FILTER (WHERE remain_count <= 0) AS DOUBLE) / count(*) AS stockout_share
FROM kr WHERE remain_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-29' GROUP BY 1, 2
