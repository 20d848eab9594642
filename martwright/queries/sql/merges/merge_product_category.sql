SELECT * EXCLUDE (record_id) FROM category_versions
WHERE record_id IS NULL
    OR load_ts > (SELECT coalesce(max(load_ts), '1900-01-01') FROM silver_product_category)
QUALIFY rank() OVER (PARTITION BY product_category_sk ORDER BY load_ts DESC, record_id DESC) = 1
