-- Share of fact rows per status within each month.
WITH g AS (
  SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month, order_status,
    count(*) AS orders
  FROM fct_sales GROUP BY ALL
)
SELECT year, month, order_status, orders, orders / sum(orders) OVER (PARTITION BY year, month) AS share FROM g
