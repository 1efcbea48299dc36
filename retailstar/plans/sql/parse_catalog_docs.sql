-- Catalog documents with validity and the top-level product_id.
WITH d AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS doc
  FROM catalog_docs
  WHERE regexp_full_match(file_name, '.*product_catalog.*\.json.*')
)
SELECT file_name, doc_no,
  CASE WHEN json_type(doc) = 'OBJECT' THEN json_extract_string(doc, '$.product_id') END AS product_id,
  json_type(doc) = 'OBJECT' AS valid,
  payload, landed_at
FROM d
