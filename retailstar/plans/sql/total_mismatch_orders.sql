-- Orders whose total is not quantity times unit price.
SELECT order_id, quantity, unit_price_cad, total_amount_cad,
  CAST(quantity * unit_price_cad AS DECIMAL(38,2)) AS expected_total,
  CAST(total_amount_cad - quantity * unit_price_cad AS DECIMAL(38,2)) AS difference
FROM fct_sales
WHERE quantity IS NOT NULL AND unit_price_cad IS NOT NULL AND total_amount_cad IS NOT NULL
  AND total_amount_cad <> quantity * unit_price_cad
