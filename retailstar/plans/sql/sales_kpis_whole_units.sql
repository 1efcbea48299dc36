-- Headline KPIs with prices and totals rounded to whole dollars while typing.
WITH b AS (
  SELECT order_id, customer_id, store_id, city, province, product_id, typed_quantity AS quantity,
    CASE WHEN typed_unit_price IS NOT NULL THEN CAST(round(p_val_raw, 0) AS DECIMAL(10,2)) END AS unit_price_cad,
    CASE WHEN typed_total IS NOT NULL THEN CAST(round(t_val_raw, 0) AS DECIMAL(10,2)) END AS total_amount_cad,
    order_status, ts_val AS transaction_timestamp, landed_at AS _ingested_at, file_name AS _file_name
  FROM (SELECT *, TRY_CAST(unit_price_cad AS DECIMAL(38,18)) AS p_val_raw, TRY_CAST(total_amount_cad AS DECIMAL(38,18)) AS t_val_raw
        FROM typed_order_records WHERE reason IS NULL)
), s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      _ingested_at DESC NULLS LAST, transaction_timestamp DESC NULLS LAST, _file_name DESC NULLS LAST,
      customer_id DESC NULLS LAST, store_id DESC NULLS LAST, city DESC NULLS LAST,
      province DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_price_cad DESC NULLS LAST, total_amount_cad DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM b) WHERE rn = 1
)
SELECT CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2)) AS total_revenue,
  count(DISTINCT order_id) AS total_orders,
  CAST(round(coalesce(sum(total_amount_cad), 0) / nullif(count(DISTINCT order_id), 0), 2) AS DECIMAL(38,2)) AS average_order_value,
  coalesce(sum(quantity), 0) AS units_sold
FROM s
