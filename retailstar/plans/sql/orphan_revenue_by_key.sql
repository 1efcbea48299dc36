-- Orphan rows and revenue per fact-to-dimension relationship.
SELECT 'product_id' AS column_name, count(*) AS orphan_rows, CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2)) AS orphan_revenue
FROM fct_sales f WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'store_id', count(*), CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2))
FROM fct_sales f WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_stores)
UNION ALL
SELECT 'customer_id', count(*), CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2))
FROM fct_sales f WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers)
UNION ALL
SELECT 'date_key', count(*), CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2))
FROM fct_sales f WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)
