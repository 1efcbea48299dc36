-- Distinct shipping locations and fact rows per customer.
SELECT customer_id, count(DISTINCT (city, province)) AS combinations, count(*) AS orders
FROM fct_sales_with_city GROUP BY customer_id
