-- The twenty declared key checks on gold.
WITH c AS (
  SELECT 'dim_products' AS model, 'product_id' AS column_name, 'unique' AS "check",
    (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dim_products', 'product_id', 'not_null', (SELECT count(*) FROM dim_products WHERE product_id IS NULL)
  UNION ALL SELECT 'dim_products', 'product_name', 'not_null', (SELECT count(*) FROM dim_products WHERE product_name IS NULL)
  UNION ALL SELECT 'dim_products', 'category', 'not_null', (SELECT count(*) FROM dim_products WHERE category IS NULL)
  UNION ALL SELECT 'dim_stores', 'store_id', 'unique', (SELECT count(*) FROM (SELECT store_id FROM dim_stores WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_stores', 'store_id', 'not_null', (SELECT count(*) FROM dim_stores WHERE store_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_date', 'date_key', 'unique', (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'date_key', 'not_null', (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
  UNION ALL SELECT 'fct_sales', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM fct_sales WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_sales', 'order_id', 'not_null', (SELECT count(*) FROM fct_sales WHERE order_id IS NULL)
  UNION ALL SELECT 'fct_sales', 'product_id', 'not_null', (SELECT count(*) FROM fct_sales WHERE product_id IS NULL)
  UNION ALL SELECT 'fct_sales', 'product_id', 'relationships', (SELECT count(*) FROM fct_sales f WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id))
  UNION ALL SELECT 'fct_sales', 'store_id', 'not_null', (SELECT count(*) FROM fct_sales WHERE store_id IS NULL)
  UNION ALL SELECT 'fct_sales', 'store_id', 'relationships', (SELECT count(*) FROM fct_sales f WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_stores p WHERE p.store_id = f.store_id))
  UNION ALL SELECT 'fct_sales', 'customer_id', 'not_null', (SELECT count(*) FROM fct_sales WHERE customer_id IS NULL)
  UNION ALL SELECT 'fct_sales', 'customer_id', 'relationships', (SELECT count(*) FROM fct_sales f WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = f.customer_id))
  UNION ALL SELECT 'fct_sales', 'date_key', 'not_null', (SELECT count(*) FROM fct_sales WHERE date_key IS NULL)
  UNION ALL SELECT 'fct_sales', 'date_key', 'relationships', (SELECT count(*) FROM fct_sales f WHERE date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_key = f.date_key))
)
SELECT model, column_name, "check", failures, failures = 0 AS passed FROM c
