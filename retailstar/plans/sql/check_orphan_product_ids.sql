-- Fact rows whose product is not in the product dimension.
SELECT order_id, product_id, total_amount_cad FROM fct_sales f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id)
