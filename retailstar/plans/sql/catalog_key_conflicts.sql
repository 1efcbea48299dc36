-- Catalog files carrying one product more than once.
SELECT file_name, product_id, count(*) AS documents, count(DISTINCT payload) AS distinct_payloads
FROM parse_catalog_docs WHERE valid AND product_id IS NOT NULL
GROUP BY file_name, product_id HAVING count(*) > 1
