-- Every dashboard figure as section, label and value.
SELECT 'kpi' AS section, 'total_revenue' AS label, CAST(total_revenue AS DECIMAL(38,2)) AS value FROM sales_kpis
UNION ALL SELECT 'kpi', 'total_orders', CAST(total_orders AS DECIMAL(38,2)) FROM sales_kpis
UNION ALL SELECT 'kpi', 'average_order_value', CAST(average_order_value AS DECIMAL(38,2)) FROM sales_kpis
UNION ALL SELECT 'kpi', 'units_sold', CAST(units_sold AS DECIMAL(38,2)) FROM sales_kpis
UNION ALL SELECT 'month', CASE WHEN year IS NOT NULL THEN printf('%04d-%02d', year, month) END, revenue FROM revenue_by_month
UNION ALL SELECT 'category', category, revenue FROM revenue_by_category
UNION ALL SELECT 'city', city, revenue FROM revenue_by_city
