-- Active customers per cohort (first purchase month) and months since.
WITH m AS (
  SELECT DISTINCT customer_id, year(date_key) * 12 + month(date_key) - 1 AS idx
  FROM fct_sales WHERE customer_id IS NOT NULL AND date_key IS NOT NULL
), f AS (SELECT customer_id, min(idx) AS first_idx FROM m GROUP BY customer_id),
c AS (
  SELECT CAST((first_idx // 12) * 100 + first_idx % 12 + 1 AS INTEGER) AS cohort_month,
    CAST(idx - first_idx AS INTEGER) AS months_since
  FROM m JOIN f USING (customer_id)
)
SELECT cohort_month, months_since, count(*) AS active_customers,
  max(count(*) FILTER (WHERE months_since = 0)) OVER (PARTITION BY cohort_month) AS cohort_size
FROM c GROUP BY cohort_month, months_since
