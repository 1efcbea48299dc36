-- Rejected order records per file and reason, with an example order id.
SELECT file_name, reason, count(*) AS rejected, min(order_id) AS example_order_id
FROM order_rejects GROUP BY file_name, reason
