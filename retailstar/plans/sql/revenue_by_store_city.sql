-- Revenue, orders and units per selling store and shipping city.
SELECT store_id, city, CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM fct_sales_with_city GROUP BY ALL
