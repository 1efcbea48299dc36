-- Catalog price periods per product, consecutive equal prices merged.
WITH v AS (
  SELECT product_id, file_name, landed_at,
    CAST(round(TRY_CAST(json_extract_string(payload, '$.price_cad') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name, product_id ORDER BY doc_no DESC) AS rn
        FROM parse_catalog_docs WHERE valid AND product_id IS NOT NULL) WHERE rn = 1
), s AS (
  SELECT *, lag(price) OVER w AS prev_price, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY product_id ORDER BY landed_at, file_name)
), starts AS (
  SELECT product_id, price, landed_at, file_name FROM s WHERE n = 1 OR price IS DISTINCT FROM prev_price
)
SELECT product_id, price AS unit_price_cad, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at, file_name) AS valid_to,
  lead(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at, file_name) IS NULL AS is_current
FROM starts
