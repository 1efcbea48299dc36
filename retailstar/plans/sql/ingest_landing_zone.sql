-- Per-feed load report of a full ingest.
SELECT 'catalog' AS feed,
  (SELECT count(*) FROM route_landing_files WHERE feed = 'catalog') AS files,
  (SELECT count(*) FROM parse_catalog_docs) AS rows_read,
  (SELECT count(*) FROM parse_catalog_docs WHERE valid) AS rows_loaded,
  (SELECT count(*) FROM parse_catalog_docs WHERE NOT valid) AS rows_rejected,
  (SELECT count(*) FROM catalog_upsert_state) AS table_rows
UNION ALL
SELECT 'orders',
  (SELECT count(*) FROM route_landing_files WHERE feed = 'orders'),
  (SELECT count(*) FROM typed_order_records),
  (SELECT count(*) FROM typed_order_records WHERE reason IS NULL),
  (SELECT count(*) FROM typed_order_records WHERE reason IS NOT NULL),
  (SELECT count(*) FROM typed_order_records WHERE reason IS NULL)
