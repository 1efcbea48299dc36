-- Rows of each gold table that pass the declared checks, and those that do not.
WITH products AS (
  SELECT *, product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AS good FROM dim_products
), facts AS (
  SELECT total_amount_cad, coalesce(
    order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products WHERE good)
    AND store_id IN (SELECT store_id FROM dim_stores WHERE store_id IS NOT NULL)
    AND customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
    AND date_key IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL), false) AS good
  FROM fct_sales
)
SELECT 'dim_products' AS table_name, count_if(good) AS published, count_if(NOT good) AS set_aside, CAST(NULL AS DECIMAL(38,2)) AS set_aside_revenue FROM products
UNION ALL SELECT 'dim_stores', count(store_id), count_if(store_id IS NULL), NULL FROM dim_stores
UNION ALL SELECT 'dim_customers', count(customer_id), count_if(customer_id IS NULL), NULL FROM dim_customers
UNION ALL SELECT 'dim_date', count(date_key), count_if(date_key IS NULL), NULL FROM dim_date
UNION ALL SELECT 'fct_sales', count_if(good), count_if(NOT good), CAST(coalesce(sum(total_amount_cad) FILTER (NOT good), 0) AS DECIMAL(38,2)) FROM facts
