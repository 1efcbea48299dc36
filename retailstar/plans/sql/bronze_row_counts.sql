-- Rows per bronze table.
SELECT 'raw_sales_orders' AS table_name, (SELECT count(*) FROM validate_order_rows) AS row_count
UNION ALL SELECT 'raw_product_catalog', (SELECT count(*) FROM catalog_upsert_state)
