-- Silver products: typed fields of the latest stored document per product id.
SELECT product_id,
  json_extract_string(raw_payload, '$.name') AS product_name,
  json_extract_string(raw_payload, '$.category') AS category,
  json_extract_string(raw_payload, '$.subcategory') AS subcategory,
  CAST(round(TRY_CAST(json_extract_string(raw_payload, '$.price_cad') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS unit_price_cad,
  TRY_CAST(json_extract_string(raw_payload, '$.is_active') AS BOOLEAN) AS is_active,
  CASE WHEN json_type(raw_payload, '$.attributes') NOT IN ('NULL')
       THEN CAST(json_extract(raw_payload, '$.attributes') AS VARCHAR) END AS extra_attributes_json,
  _ingested_at AS ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY _ingested_at DESC, raw_payload DESC) AS rn
  FROM catalog_upsert_state
) WHERE rn = 1
