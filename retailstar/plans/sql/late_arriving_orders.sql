-- Current versions loaded more than seven days after the transaction.
SELECT order_id, store_id, transaction_at, ingested_at, _file_name,
  CAST(floor(epoch_us(ingested_at - transaction_at) / 86400000000) AS INTEGER) AS lag_days_actual
FROM stg_sales_orders
WHERE transaction_at IS NOT NULL AND ingested_at - transaction_at > INTERVAL 7 DAY
