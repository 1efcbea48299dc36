-- Revenue and orders per shipping city.
SELECT city, CAST(sum(total_amount_cad) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM fct_sales_with_city GROUP BY city
