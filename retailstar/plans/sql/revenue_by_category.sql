-- Revenue, orders and units per category of the product dimension.
SELECT p.category, CAST(sum(f.total_amount_cad) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT f.order_id) AS orders, sum(f.quantity) AS units
FROM fct_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category
