-- Sales under each catalog price period, and those outside all periods in one row.
WITH p AS (
  SELECT product_id, unit_price_cad, lag(unit_price_cad) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price_cad,
    valid_from, valid_to
  FROM product_price_history WHERE valid_to IS NULL OR valid_from < valid_to
), f AS (
  SELECT fct_sales.*, p.product_id AS pid, p.valid_from AS vf
  FROM fct_sales LEFT JOIN p ON fct_sales.product_id = p.product_id AND transaction_at >= p.valid_from
    AND (p.valid_to IS NULL OR transaction_at < p.valid_to)
), s AS (
  SELECT pid, vf, coalesce(sum(total_amount_cad), 0) AS revenue, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0) AS units
  FROM f GROUP BY ALL
)
SELECT p.*, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue, coalesce(orders, 0) AS orders, CAST(coalesce(units, 0) AS BIGINT) AS units
FROM p LEFT JOIN s ON p.product_id = s.pid AND p.valid_from = s.vf
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, CAST(revenue AS DECIMAL(38,2)), orders, CAST(units AS BIGINT) FROM s WHERE pid IS NULL
