-- Revenue, orders and units per date.
SELECT date_key, CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0) AS units
FROM fct_sales GROUP BY date_key
