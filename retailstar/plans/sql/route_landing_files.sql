-- Each listed file with the feed its name routes it to.
SELECT file_name,
  CASE WHEN regexp_full_match(file_name, '.*sales_orders.*\.csv') THEN 'orders'
       WHEN regexp_full_match(file_name, '.*product_catalog.*\.json.*') THEN 'catalog' END AS feed,
  byte_size, modified_at
FROM landing_files
