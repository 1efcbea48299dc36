-- Orders whose fact row changes when the middle file of the landing history is taken back.
WITH files AS (
  SELECT _file_name, row_number() OVER (ORDER BY min(_ingested_at), _file_name) AS n, count(*) OVER () AS total
  FROM validate_order_rows GROUP BY _file_name
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, transaction_timestamp DESC NULLS LAST,
      _file_name DESC NULLS LAST, customer_id DESC NULLS LAST, store_id DESC NULLS LAST, city DESC NULLS LAST,
      province DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price_cad DESC NULLS LAST,
      total_amount_cad DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
  FROM validate_order_rows WHERE _file_name NOT IN (SELECT _file_name FROM files WHERE n = (total + 1) // 2)
), after AS (
  SELECT order_id, customer_id, store_id, product_id, CAST(transaction_timestamp AS DATE) AS date_key, order_status,
    quantity, unit_price_cad, total_amount_cad, transaction_timestamp AS transaction_at
  FROM kept WHERE rn = 1
), changed AS (
  SELECT * FROM fct_sales EXCEPT SELECT * FROM after
)
SELECT c.order_id, CASE WHEN a.found THEN 'restored' ELSE 'removed' END AS effect,
  c.total_amount_cad AS amount_before, a.total_amount_cad AS amount_after
FROM changed c LEFT JOIN (SELECT *, true AS found FROM after) a ON a.order_id IS NOT DISTINCT FROM c.order_id
