-- Buying customers per month and the share who bought in an earlier month.
WITH m AS (
  SELECT DISTINCT customer_id, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
    year(date_key) * 12 + month(date_key) AS idx
  FROM fct_sales WHERE customer_id IS NOT NULL AND date_key IS NOT NULL
), f AS (SELECT customer_id, min(idx) AS first_idx FROM m GROUP BY customer_id)
SELECT year, month, count(*) AS customers, count(*) FILTER (WHERE idx > first_idx) AS repeat_customers,
  CAST(count(*) FILTER (WHERE idx > first_idx) AS DOUBLE) / count(*) AS repeat_rate
FROM m JOIN f USING (customer_id) GROUP BY year, month
