-- Product dimension with colour, fill and waterproof promoted to columns.
SELECT product_id, product_name, category, subcategory, unit_price_cad, is_active,
  json_extract_string(extra_attributes_json, '$.color') AS attribute_color,
  json_extract_string(extra_attributes_json, '$.fill') AS attribute_fill,
  CASE WHEN lower(json_extract_string(extra_attributes_json, '$.waterproof')) IN ('true','yes','y','t','1') THEN true
       WHEN lower(json_extract_string(extra_attributes_json, '$.waterproof')) IN ('false','no','n','f','0') THEN false
  END AS is_waterproof,
  ingested_at AS updated_at
FROM stg_product_catalog
