SELECT * EXCLUDE (record_id) FROM product_versions
WHERE record_id IS NULL
    OR load_ts > (SELECT coalesce(max(load_ts), '1900-01-01') FROM silver_products)
QUALIFY rank() OVER (PARTITION BY product_sk ORDER BY load_ts DESC, record_id DESC) = 1
