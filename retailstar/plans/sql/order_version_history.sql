-- Versions, files, load period and statuses per order.
SELECT b.order_id, count(*) AS versions, count(DISTINCT b._file_name) AS files,
  min(b._ingested_at) AS first_loaded_at, max(b._ingested_at) AS last_loaded_at,
  count(DISTINCT b.order_status) AS statuses, any_value(s.order_status) AS final_status
FROM validate_order_rows b LEFT JOIN stg_sales_orders s ON s.order_id = b.order_id
WHERE b.order_id IS NOT NULL GROUP BY b.order_id
