-- Old ten-field or new eleven-field layout, decided per record.
SELECT file_name, order_id, customer_id, store_id, city, province, product_id,
  quantity, unit_price_cad, total_amount_cad,
  CASE WHEN field_11 IS NOT NULL THEN field_10 END AS order_status,
  coalesce(field_11, field_10) AS time_text,
  CASE WHEN field_11 IS NOT NULL THEN 'new' ELSE 'old' END AS layout,
  landed_at
FROM parse_order_fields
