-- Periods of the city and province shown for each customer after each load.
WITH c AS (
  SELECT customer_id, _ingested_at, city, province FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, _ingested_at ORDER BY transaction_timestamp DESC NULLS LAST,
      order_id DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST) AS rn
    FROM validate_order_rows WHERE customer_id IS NOT NULL) WHERE rn = 1
), s AS (
  SELECT *, lag(city) OVER w AS pc, lag(province) OVER w AS pp, row_number() OVER w AS n
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at)
)
SELECT customer_id, city, province, _ingested_at AS valid_from,
  lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS valid_to
FROM s WHERE n = 1 OR city IS DISTINCT FROM pc OR province IS DISTINCT FROM pp
