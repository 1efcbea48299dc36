-- Headline KPIs over all statuses.
SELECT CAST(coalesce(sum(total_amount_cad), 0) AS DECIMAL(38,2)) AS total_revenue,
  count(DISTINCT order_id) AS total_orders,
  CAST(round(coalesce(sum(total_amount_cad), 0) / nullif(count(DISTINCT order_id), 0), 2) AS DECIMAL(38,2)) AS average_order_value,
  coalesce(sum(quantity), 0) AS units_sold
FROM fct_sales
