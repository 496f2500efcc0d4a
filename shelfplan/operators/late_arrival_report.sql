-- late_arrival_report: DuckDB reference over the stored tables, registered as views by name.
SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE (DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER)) - sale_date > 1) AS late_rows,
  CAST(max((DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER)) - sale_date) AS INTEGER) AS max_delay_days
FROM sale GROUP BY 1, 2
