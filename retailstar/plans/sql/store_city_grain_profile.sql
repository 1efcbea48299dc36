-- Distinct shipping locations and fact rows per store.
SELECT store_id, count(DISTINCT (city, province)) AS combinations, count(*) AS orders
FROM fct_sales_with_city GROUP BY store_id
