-- Ten best-selling products by revenue per category.
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, units FROM (
  SELECT p.category, f.product_id, p.product_name,
    CAST(coalesce(sum(f.total_amount_cad), 0) AS DECIMAL(38,2)) AS revenue,
    coalesce(sum(f.quantity), 0) AS units,
    row_number() OVER (PARTITION BY p.category ORDER BY coalesce(sum(f.total_amount_cad), 0) DESC, f.product_id) AS rank
  FROM fct_sales f JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY p.category, f.product_id, p.product_name
) WHERE rank <= 10
