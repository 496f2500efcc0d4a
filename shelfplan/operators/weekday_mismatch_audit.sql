-- weekday_mismatch_audit: DuckDB reference over the stored tables, registered as views by name.
SELECT branch_id, count(*) AS rows, count(*) FILTER (WHERE dw <> isodow(sale_date)) AS mismatched,
  count(*) FILTER (WHERE dw = isodow(sale_date) % 7 + 1) AS sunday_first,
  CAST(count(*) FILTER (WHERE dw <> isodow(sale_date)) AS DOUBLE) / count(*) AS mismatch_share
FROM sale WHERE dw IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE dw <> isodow(sale_date)) > 0
