-- Daily 07:30 runs replayed: state after each run, recomputed from all rows loaded by then.
WITH b AS (
  SELECT *, CASE WHEN strftime(_ingested_at, '%H:%M:%S.%f') <= '07:30:00.000000'
                 THEN CAST(_ingested_at AS DATE) ELSE CAST(_ingested_at AS DATE) + 1 END AS run_date
  FROM validate_order_rows
), d AS (
  SELECT *, CASE WHEN strftime(landed_at, '%H:%M:%S.%f') <= '07:30:00.000000'
                 THEN CAST(landed_at AS DATE) ELSE CAST(landed_at AS DATE) + 1 END AS run_date
  FROM parse_catalog_docs
), bounds AS (
  SELECT CAST(min(x) AS DATE) AS lo, CAST(max(x) - INTERVAL 7 HOUR - INTERVAL 30 MINUTE - INTERVAL 1 MICROSECOND AS DATE) + 1 AS hi
  FROM (SELECT landed_at AS x FROM order_rows UNION ALL SELECT landed_at FROM catalog_docs)
), cal AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS run_date FROM bounds
), latest AS (
  SELECT c.run_date, b.total_amount_cad,
    row_number() OVER (PARTITION BY c.run_date, b.order_id ORDER BY b._ingested_at DESC,
      b.transaction_timestamp DESC NULLS LAST, b._file_name DESC NULLS LAST, b.customer_id DESC NULLS LAST,
      b.store_id DESC NULLS LAST, b.city DESC NULLS LAST, b.province DESC NULLS LAST, b.product_id DESC NULLS LAST,
      b.quantity DESC NULLS LAST, b.unit_price_cad DESC NULLS LAST, b.total_amount_cad DESC NULLS LAST,
      b.order_status DESC NULLS LAST) AS rn
  FROM cal c JOIN b ON b.run_date <= c.run_date
)
SELECT c.run_date,
  (SELECT count(*) FROM b WHERE b.run_date = c.run_date) AS orders_loaded,
  (SELECT count(*) FROM latest l WHERE l.run_date = c.run_date AND l.rn = 1) AS silver_orders,
  (SELECT count(DISTINCT product_id) FROM d WHERE d.valid AND d.run_date <= c.run_date) AS products,
  CAST((SELECT coalesce(sum(total_amount_cad), 0) FROM latest l WHERE l.run_date = c.run_date AND l.rn = 1) AS DECIMAL(38,2)) AS revenue_to_date
FROM cal c
