SELECT * EXCLUDE (record_id, sales_channel) FROM sales_versions WHERE record_id IS NULL
