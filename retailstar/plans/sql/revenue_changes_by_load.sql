-- Revenue per month after every load, from all rows loaded by then, compared with the load before.
WITH loads AS (
  SELECT DISTINCT _ingested_at AS loaded_at FROM validate_order_rows
), state AS (
  SELECT l.loaded_at, b.transaction_timestamp AS at, b.total_amount_cad AS amount,
    row_number() OVER (PARTITION BY l.loaded_at, b.order_id ORDER BY _ingested_at DESC, transaction_timestamp DESC NULLS LAST, _file_name DESC NULLS LAST, customer_id DESC NULLS LAST,
      store_id DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_price_cad DESC NULLS LAST, total_amount_cad DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
  FROM loads l JOIN validate_order_rows b ON b._ingested_at <= l.loaded_at
), months AS (
  SELECT DISTINCT year(transaction_timestamp) AS year, month(transaction_timestamp) AS month FROM validate_order_rows
), revenue AS (
  SELECT l.loaded_at, m.year, m.month, coalesce(sum(s.amount), 0) AS revenue
  FROM loads l CROSS JOIN months m
  LEFT JOIN state s ON s.loaded_at = l.loaded_at AND s.rn = 1
    AND year(s.at) IS NOT DISTINCT FROM m.year AND month(s.at) IS NOT DISTINCT FROM m.month
  GROUP BY ALL
), changes AS (
  SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY year, month ORDER BY loaded_at), 0) AS change FROM revenue
)
SELECT loaded_at, CAST(year AS INT) AS year, CAST(month AS INT) AS month,
  CAST(change AS DECIMAL(38,2)) AS revenue_change, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM changes WHERE change <> 0
