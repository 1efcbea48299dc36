-- Monthly revenue, with one undated row.
SELECT d.year, d.month, d.month_name, d.year * 100 + d.month AS sort_key,
  CAST(sum(f.total_amount_cad) AS DECIMAL(38,2)) AS revenue, count(DISTINCT f.order_id) AS orders
FROM fct_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name
