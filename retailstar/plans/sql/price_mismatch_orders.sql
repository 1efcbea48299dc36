-- Orders sold at a price other than the catalog price.
SELECT f.order_id, f.product_id, f.unit_price_cad AS order_price, p.unit_price_cad AS catalog_price,
  CAST(f.unit_price_cad - p.unit_price_cad AS DECIMAL(10,2)) AS difference
FROM fct_sales f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.unit_price_cad IS NOT NULL AND p.unit_price_cad IS NOT NULL AND f.unit_price_cad <> p.unit_price_cad
