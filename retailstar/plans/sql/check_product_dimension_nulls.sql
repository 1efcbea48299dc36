-- Product rows failing not-null on id, name or category.
SELECT product_id, product_name, category, updated_at FROM dim_products
WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL
