-- Fact rows with a NULL key and the names of the NULL keys.
SELECT *, concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN store_id IS NULL THEN 'store_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN date_key IS NULL THEN 'date_key' END) AS null_columns
FROM fct_sales
WHERE order_id IS NULL OR product_id IS NULL OR store_id IS NULL OR customer_id IS NULL OR date_key IS NULL
