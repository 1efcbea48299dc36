-- Order ids occurring more than once in bronze.
SELECT order_id, count(*) AS occurrences FROM validate_order_rows
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
