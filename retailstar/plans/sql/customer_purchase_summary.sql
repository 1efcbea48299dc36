-- Orders, revenue, units, purchase period and stores per customer.
SELECT customer_id, count(DISTINCT order_id) AS orders,
  CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2)) AS revenue, sum(quantity) AS units,
  min(transaction_at) AS first_order_at, max(transaction_at) AS last_order_at,
  count(DISTINCT store_id) AS stores
FROM fct_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
