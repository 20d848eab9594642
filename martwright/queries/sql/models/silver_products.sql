SELECT * EXCLUDE (record_id) FROM product_versions WHERE record_id IS NULL
