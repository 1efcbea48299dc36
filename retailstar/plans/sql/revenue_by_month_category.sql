-- Revenue and units per month and category.
SELECT d.year, d.month, p.category, CAST(sum(f.total_amount_cad) AS DECIMAL(38,2)) AS revenue,
  coalesce(sum(f.quantity), 0) AS units
FROM fct_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY d.year, d.month, p.category
