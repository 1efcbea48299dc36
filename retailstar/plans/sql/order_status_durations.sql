-- Median days between the load that first shows an order's status and the one that shows the next.
WITH ranked AS (
  SELECT order_id, _ingested_at AS loaded_at, store_id, order_status,
    row_number() OVER (PARTITION BY order_id, _ingested_at ORDER BY _ingested_at DESC, transaction_timestamp DESC NULLS LAST, _file_name DESC NULLS LAST, customer_id DESC NULLS LAST,
      store_id DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_price_cad DESC NULLS LAST, total_amount_cad DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
  FROM validate_order_rows WHERE order_id IS NOT NULL
), versions AS (
  SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY loaded_at) AS status_before
  FROM ranked WHERE rn = 1 AND order_status IS NOT NULL
), stays AS (
  SELECT order_status AS from_status, lead(order_status) OVER o AS to_status, lead(store_id) OVER o AS store_id,
    epoch_us(lead(loaded_at) OVER o) - epoch_us(loaded_at) AS lasted
  FROM versions WHERE status_before IS DISTINCT FROM order_status
  WINDOW o AS (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT store_id, from_status, to_status, count(*) AS changes, median(lasted) / 86400000000 AS median_days
FROM stays WHERE to_status IS NOT NULL GROUP BY ALL
