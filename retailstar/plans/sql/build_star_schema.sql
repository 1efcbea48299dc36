-- Row counts of the seven silver and gold tables.
SELECT 'stg_sales_orders' AS table_name, (SELECT count(*) FROM stg_sales_orders) AS row_count
UNION ALL SELECT 'stg_product_catalog', (SELECT count(*) FROM stg_product_catalog)
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'dim_stores', (SELECT count(*) FROM dim_stores)
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'fct_sales', (SELECT count(*) FROM fct_sales)
