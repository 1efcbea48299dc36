-- Revenue, orders and units per shipping province and month.
SELECT province, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
  CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0) AS units
FROM fct_sales_with_city GROUP BY ALL
