-- Silver orders: the latest version of each order id.
SELECT order_id, customer_id, store_id, city, province, product_id, quantity, unit_price_cad,
  total_amount_cad, order_status, transaction_timestamp AS transaction_at, _file_name,
  _ingested_at AS ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    _ingested_at DESC NULLS LAST, transaction_timestamp DESC NULLS LAST, _file_name DESC NULLS LAST,
    customer_id DESC NULLS LAST, store_id DESC NULLS LAST, city DESC NULLS LAST,
    province DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
    unit_price_cad DESC NULLS LAST, total_amount_cad DESC NULLS LAST,
    order_status DESC NULLS LAST) AS rn
  FROM validate_order_rows
) WHERE rn = 1
