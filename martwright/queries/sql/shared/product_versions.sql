SELECT @key(product_id) AS product_sk, @trim(product_id) AS product_id,
    @trim(product_category_id) AS product_category_id, @trim(product_name) AS product_name,
    load_ts, record_id
FROM (
    SELECT *, TIMESTAMP '2025-01-06 06:00:00' AS load_ts FROM raw_products
    UNION ALL BY NAME FROM product_deliveries
)
WHERE product_id IS NOT NULL
