-- Order-feed records with header lines dropped and null tokens as NULL.
SELECT file_name,
  CASE WHEN order_id IN ('NULL','null','') THEN NULL ELSE order_id END AS order_id,
  CASE WHEN customer_id IN ('NULL','null','') THEN NULL ELSE customer_id END AS customer_id,
  CASE WHEN store_id IN ('NULL','null','') THEN NULL ELSE store_id END AS store_id,
  CASE WHEN city IN ('NULL','null','') THEN NULL ELSE city END AS city,
  CASE WHEN province IN ('NULL','null','') THEN NULL ELSE province END AS province,
  CASE WHEN product_id IN ('NULL','null','') THEN NULL ELSE product_id END AS product_id,
  CASE WHEN quantity IN ('NULL','null','') THEN NULL ELSE quantity END AS quantity,
  CASE WHEN unit_price_cad IN ('NULL','null','') THEN NULL ELSE unit_price_cad END AS unit_price_cad,
  CASE WHEN total_amount_cad IN ('NULL','null','') THEN NULL ELSE total_amount_cad END AS total_amount_cad,
  CASE WHEN field_10 IN ('NULL','null','') THEN NULL ELSE field_10 END AS field_10,
  CASE WHEN field_11 IN ('NULL','null','') THEN NULL ELSE field_11 END AS field_11,
  landed_at
FROM order_rows
WHERE regexp_full_match(file_name, '.*sales_orders.*\.csv')
  AND order_id IS DISTINCT FROM 'order_id'
