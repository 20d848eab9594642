SELECT * EXCLUDE (record_id) FROM customer_versions WHERE record_id IS NULL
