-- Typed values of each resolved record and the first reason it fails, if any.
WITH v AS (
  SELECT *,
    trim(quantity, E' \t\n\r') AS q_text,
    round(TRY_CAST(trim(quantity, E' \t\n\r') AS DECIMAL(38,18)), 0) AS q_val,
    round(TRY_CAST(unit_price_cad AS DECIMAL(38,18)), 2) AS p_val,
    round(TRY_CAST(total_amount_cad AS DECIMAL(38,18)), 2) AS t_val,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN length(time_text) = 10 THEN time_text || ' 00:00:00'
                            ELSE replace(time_text, 'T', ' ') END AS TIMESTAMP) END AS ts_val
  FROM resolve_order_layout
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(q_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(q_val) < 10000000000
         THEN CAST(q_val AS BIGINT) END AS typed_quantity,
    CASE WHEN regexp_full_match(unit_price_cad, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(p_val) < 100000000
         THEN CAST(p_val AS DECIMAL(10,2)) END AS typed_unit_price,
    CASE WHEN regexp_full_match(total_amount_cad, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(t_val) < 100000000
         THEN CAST(t_val AS DECIMAL(10,2)) END AS typed_total
  FROM v
)
SELECT *,
  CASE WHEN quantity IS NOT NULL AND typed_quantity IS NULL THEN 'quantity'
       WHEN unit_price_cad IS NOT NULL AND typed_unit_price IS NULL THEN 'unit_price_cad'
       WHEN total_amount_cad IS NOT NULL AND typed_total IS NULL THEN 'total_amount_cad'
       WHEN time_text IS NOT NULL AND ts_val IS NULL THEN 'transaction_timestamp'
       WHEN coalesce(length(order_id) > 50, false) OR coalesce(length(customer_id) > 50, false)
         OR coalesce(length(store_id) > 50, false) OR coalesce(length(city) > 100, false)
         OR coalesce(length(province) > 10, false) OR coalesce(length(product_id) > 50, false)
         OR coalesce(length(order_status) > 50, false) THEN 'length'
  END AS reason
FROM t
