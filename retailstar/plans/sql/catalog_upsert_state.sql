-- Stored documents after merging every valid document in landing order.
SELECT product_id, payload AS raw_payload, landed_at AS _ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY landed_at DESC, file_name DESC, doc_no DESC) AS rn
  FROM parse_catalog_docs WHERE valid AND product_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT product_id, payload, landed_at FROM parse_catalog_docs WHERE valid AND product_id IS NULL
