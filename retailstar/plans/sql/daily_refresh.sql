-- Row counts reported by the five stages of the daily run.
SELECT CAST(1 AS INTEGER) AS seq, 'ingest_catalog' AS stage, (SELECT count(*) FROM catalog_upsert_state) AS row_count
UNION ALL SELECT 2, 'ingest_orders', (SELECT count(*) FROM validate_order_rows)
UNION ALL SELECT 3, 'build_models', (SELECT count(*) FROM fct_sales)
UNION ALL SELECT 4, 'test_models', (SELECT count(*) FROM run_model_checks WHERE NOT passed)
UNION ALL SELECT 5, 'refresh_dashboard', (SELECT count(*) FROM refresh_sales_dashboard)
