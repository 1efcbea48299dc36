-- Per listed order file: layout and record counts.
SELECT l.file_name, l.modified_at,
  CASE WHEN a.any_new THEN 'new' WHEN NOT a.any_new THEN 'old' END AS layout,
  coalesce(a.rows_read, 0) AS rows_read,
  coalesce(a.rows_accepted, 0) AS rows_accepted,
  coalesce(a.rows_rejected, 0) AS rows_rejected
FROM landing_files l
LEFT JOIN (
  SELECT file_name, count(*) AS rows_read,
    count(*) FILTER (WHERE reason IS NULL) AS rows_accepted,
    count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected,
    bool_or(layout = 'new') AS any_new
  FROM typed_order_records GROUP BY file_name
) a ON a.file_name = l.file_name
WHERE regexp_full_match(l.file_name, '.*sales_orders.*\.csv')
