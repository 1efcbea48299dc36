-- Bronze orders: accepted records, typed, with load time and source file.
SELECT order_id, customer_id, store_id, city, province, product_id,
  typed_quantity AS quantity, typed_unit_price AS unit_price_cad, typed_total AS total_amount_cad,
  order_status, ts_val AS transaction_timestamp, landed_at AS _ingested_at, file_name AS _file_name
FROM typed_order_records
WHERE reason IS NULL
